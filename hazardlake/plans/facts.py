"""Report cleaning shared by the load and the analytics: classification, loss parsing, fact columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.classify import classify_disaster, infer_magnitude_unit
from hazardlake.functions.dates import month_date
from hazardlake.functions.loss import parse_loss

# The shared report record every feed is projected onto (besides staging_id and ingested_at).
RECORD_FIELDS = (
    "source_event_id", "event_time", "location_text", "latitude", "longitude", "disaster_type",
    "magnitude_value", "magnitude_unit", "fatalities", "economic_loss", "affected", "raw_json",
)
RECORD_DDL = (
    "source_name STRING, source_event_id STRING, event_time TIMESTAMP, location_text STRING, "
    "latitude DOUBLE, longitude DOUBLE, disaster_type STRING, magnitude_value DOUBLE, magnitude_unit STRING, "
    "fatalities INT, economic_loss STRING, affected INT, raw_json STRING"
)
STAGING_COLUMNS = ("staging_id", "source_name") + RECORD_FIELDS + ("ingested_at",)


def report_facts(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One master fact per report with an event time, without dimension keys.

    Columns: event_id, event_time, event_month, disaster_group, disaster_type, disaster_subtype,
    fatalities_total, economic_loss_usd, affected_total, magnitude, magnitude_unit, is_master_event,
    then the ``keep`` columns unchanged.
    """
    c = classify_disaster(F.col("disaster_type"))
    return (raw.where(F.col("event_time").isNotNull())
            .select(F.col("staging_id").alias("event_id"), "event_time",
                    month_date(F.col("event_time")).alias("event_month"),
                    c["disaster_group"].alias("disaster_group"), c["disaster_type"].alias("disaster_type"),
                    c["disaster_subtype"].alias("disaster_subtype"),
                    F.col("fatalities").alias("fatalities_total"),
                    parse_loss(F.col("economic_loss")).alias("economic_loss_usd"),
                    F.col("affected").alias("affected_total"),
                    F.col("magnitude_value").alias("magnitude"),
                    infer_magnitude_unit(F.col("magnitude_value"), F.col("magnitude_unit"),
                                         c["disaster_type"]).alias("magnitude_unit"),
                    F.lit(True).alias("is_master_event"), *(keep or [])))
