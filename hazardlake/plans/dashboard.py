"""The dashboard's panels, answered from a stored warehouse folder alone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.plans import analytics

PANEL_DDL = ("panel STRING, position INT, event_time TIMESTAMP, disaster_group STRING, event_count BIGINT, "
             "fatalities BIGINT, economic_loss BIGINT, affected BIGINT, event_id BIGINT, disaster_type STRING, "
             "location_name STRING, country_iso3 STRING")


def stored_recent_events(spark: SparkSession, warehouse: str, n: int = 10) -> DataFrame:
    """The newest n masters; only those n rows meet the location dimension."""
    facts = spark.read.parquet(os.path.join(warehouse, "event_fact")).where("is_master_event")
    top = facts.orderBy(F.col("event_time").desc(), F.col("event_id").asc()).limit(n)
    places = spark.read.parquet(os.path.join(warehouse, "location_dim")).select("location_id", "location_name", "country_iso3")
    return analytics.recent_events(top.join(places, "location_id", "left"), n)


def _panel(name: str, rows: DataFrame, **values) -> DataFrame:
    """Rows of one panel in the shared columns; what the panel does not show is null."""
    values["panel"] = F.lit(name)
    columns = [c.split(" ") for c in PANEL_DDL.split(", ")]
    return rows.select(*[values.get(c, F.lit(None)).cast(kind.lower()).alias(c) for c, kind in columns])


def panels(spark: SparkSession, warehouse: str, start_date=None, end_date=None, disaster_group=None,
           n: int = 20) -> DataFrame:
    """Headline totals, the monthly series and the newest events, one row per panel and position.

    Dates filter the totals and the series, the group only the series; the newest events are never filtered.
    """
    facts = spark.read.parquet(os.path.join(warehouse, "event_fact"))
    totals = analytics.kpi_totals(facts, start_date, end_date)
    monthly = analytics.monthly_by_group(analytics.filter_master_events(facts, start_date, end_date, disaster_group))
    # One row per month and group: small enough to number in one task.
    place = F.row_number().over(Window.orderBy("time_bucket", "disaster_group"))
    c = F.col
    return (_panel("totals", totals, position=F.lit(1), event_count=c("total_events"), fatalities=c("total_fatalities"),
                   economic_loss=c("total_economic_loss"), affected=c("total_affected"))
            .unionByName(_panel("monthly", monthly, position=place, event_time=c("time_bucket"),
                                disaster_group=c("disaster_group"), event_count=c("event_count"),
                                fatalities=c("total_fatalities"), economic_loss=c("total_economic_loss")))
            .unionByName(_panel("recent", stored_recent_events(spark, warehouse, n), position=c("rank"),
                                fatalities=c("fatalities_total"), economic_loss=c("economic_loss_usd"),
                                **{k: c(k) for k in ("event_time", "disaster_group", "event_id", "disaster_type",
                                                     "location_name", "country_iso3")})))
