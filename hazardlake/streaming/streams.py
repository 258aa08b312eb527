"""Structured Streaming versions of the load, the packet intake and the monthly series.

All three read landed Parquet as file streams, keep their progress in a checkpoint folder and can be
stopped and restarted at any point. Micro-batch sinks are idempotent (keyed appends), so a batch that
is replayed after a failure writes nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.dates import month_start
from hazardlake.functions.loss import parse_loss
from hazardlake.functions.classify import classify_disaster
from hazardlake.plans import warehouse as wh
from hazardlake.sources import packets as pk
from hazardlake.sources import staging

PACKET_WATERMARK = "7 days"


def _file_stream(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """A Parquet file stream over ``path``: a file, a folder of files, or a glob that picks some of them by name."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, name = os.path.split(path.rstrip("/"))
    # A stream takes a plain path for a folder; as a glob, the name may stand for a single file as well.
    return reader.parquet(path if any(ch in path for ch in "*?[{") else os.path.join(folder, f"{{{name}}}"))


def stream_etl(spark: SparkSession, raw_path: str, ledger: DataFrame, gazetteer: DataFrame,
               country_codes: DataFrame, warehouse: str, checkpoint: str, max_files: int | None = None) -> str:
    """Load staging rows as they land, each micro-batch through the batch load.

    Rows already in ``ledger`` when the stream starts, or in the warehouse's own ledger, are skipped.
    Per-row results are appended (keyed by staging_id) under ``<warehouse>/load_results``, whose path
    is returned. Runs until the available input is consumed.
    """
    results_path = os.path.join(warehouse, "load_results")
    initial = ledger.select("staging_id", "batch_id", "status", "processed_at")

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        wh.run_load(spark, batch, initial, gazetteer, country_codes, warehouse, results_path)

    query = (_file_stream(spark, raw_path, max_files).writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return results_path


def stream_packets(spark: SparkSession, packets_path: str, staged: DataFrame, staging_path: str,
                   checkpoint: str, as_of, max_files: int | None = None) -> str:
    """Stage packets as they arrive; resent packets within the watermark are dropped.

    The packet timestamp is the event time, with a 7-day watermark (packets arrive at most three days
    late); ``dropDuplicatesWithinWatermark`` keeps the first copy of each packet_id. Each micro-batch
    stages its new records against ``staged`` and everything appended before. Packets whose timestamp cannot be
    read have no place in the watermark; a second pass stages them. Returns ``staging_path``.
    """
    packets = _file_stream(spark, packets_path, max_files).withColumn("packet_time", F.try_to_timestamp("timestamp"))
    stream = (packets.where(F.col("packet_time").isNotNull())
              .withWatermark("packet_time", PACKET_WATERMARK)
              .dropDuplicatesWithinWatermark(["packet_id"]))

    def stage_batch(batch: DataFrame, epoch_id: int) -> None:
        records = pk.normalize_packets(batch, as_of)
        staging.stage(staging.to_record_schema(records), staged, staging_path)

    for name, part in (("timed", stream), ("untimed", packets.where(F.col("packet_time").isNull()))):
        query = (part.writeStream.foreachBatch(stage_batch).option("checkpointLocation", os.path.join(checkpoint, name))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return staging_path


def monthly_series_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming monthly counts, deaths and losses per group (state: months x groups; no watermark)."""
    c = classify_disaster(F.col("disaster_type"))
    facts = raw_stream.where(F.col("event_time").isNotNull()).select(
        month_start(F.col("event_time")).alias("time_bucket"), c["disaster_group"].alias("disaster_group"),
        F.col("fatalities"), parse_loss(F.col("economic_loss")).alias("loss"))
    return facts.groupBy("time_bucket", "disaster_group").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.coalesce(F.sum("fatalities"), F.lit(0)).cast("bigint").alias("total_fatalities"),
        F.coalesce(F.sum("loss"), F.lit(0)).cast("bigint").alias("total_economic_loss"))


def stream_monthly(spark: SparkSession, raw_path: str, out_dir: str, checkpoint: str,
                   max_files: int | None = None) -> str:
    """Keep the complete monthly series current; each micro-batch writes the whole series as a new snapshot.

    A batch that is replayed after a stop writes its own snapshot again.

    Snapshots go to ``<out_dir>/epoch=<n>``; the latest one is the current series.
    """
    series = monthly_series_stream(_file_stream(spark, raw_path, max_files))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"epoch={epoch_id:012d}"))

    query = (series.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest series snapshot written by ``stream_monthly``."""
    snaps = spark.read.parquet(out_dir)
    last = snaps.agg(F.max("epoch")).first()[0]
    return snaps.where(F.col("epoch") == F.lit(last)).drop("epoch")
