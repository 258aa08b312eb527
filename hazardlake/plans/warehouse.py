"""The warehouse load: staging rows to a month-partitioned star schema with lineage and a ledger.

Tables (Parquet folders under one warehouse root):
    event_fact              partitioned by event_month
    event_type_dim          (group, type, subtype), seeded, keyed by a hash of the triple
    location_dim            first-writer-wins locations keyed by the creating report's staging_id
    magnitude_dim           one row per fact with a magnitude value
    source_audit_dim        one lineage row per load and processed staging row, success or error
    event_source_junction   fact -> audit links with weight 1.0
    load_ledger             (staging_id, batch_id, status, processed_at); written last

Keys are deterministic (staging ids and hashes), and every table only appends keys it does not have
yet, so a load that stops anywhere and runs again converges to the tables of one uninterrupted run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.functions.classify import SEED_EVENT_TYPES, classify_disaster, infer_magnitude_unit
from hazardlake.functions.dates import month_date
from hazardlake.functions.loss import parse_loss
from hazardlake.operators.gazetteer import attach_country, attach_place, fill_coordinates
from hazardlake.operators.locations import snap_locations
from hazardlake.session import cut_lineage
from hazardlake.tables import BROADCAST_ROW_LIMIT, bounded_broadcast, read_or_none

TRIPLE = ("disaster_group", "disaster_type", "disaster_subtype")
NULL_EVENT_TIME = "null_event_time"
END_BEFORE_START = "end_before_start"
DUPLICATE_KEY = "duplicate_key"


# ---------------------------------------------------------------- pending rows

def pending(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staging rows whose staging_id occurs nowhere in the ledger, whatever its status."""
    return raw.join(ledger.select("staging_id"), "staging_id", "left_anti")


def failed(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staging rows that were tried and never loaded, with their ``attempts`` and ``last_failed_at``."""
    tried = ledger.groupBy("staging_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("processed_at").alias("last_failed_at"),
        F.count_if(F.col("status") == "success").alias("_loaded"))
    return raw.join(tried.where("_loaded = 0").drop("_loaded"), "staging_id")


def oldest_pending(pending_rows: DataFrame, n: int | None = 1000) -> DataFrame:
    """The n pending rows with the smallest (ingested_at, staging_id), with their 1-based position.

    The top n is taken per partition before a single small sort; ``n=None`` ranks every pending row
    with a range-partitioned sort and per-partition offsets instead.
    """
    order = [F.col("ingested_at").asc(), F.col("staging_id").asc()]
    base = pending_rows.select("staging_id", "ingested_at")
    if n is None:
        return global_positions(base, order)
    top = base.orderBy(*order).limit(n)
    return top.select("staging_id", "ingested_at", F.row_number().over(Window.orderBy(*order)).cast("int")
                      .alias("position"))


def global_positions(df: DataFrame, order: list) -> DataFrame:
    """1-based position of every row in a total order, without funnelling rows through one task.

    The range-partitioned sort is checkpointed (its partition boundaries are sampled, so they must not be
    recomputed); each row's position is its partition's offset - the sizes of all earlier partitions,
    a table of one row per partition - plus its rank inside the partition.
    """
    placed = cut_lineage(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (placed.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_offset") + local).cast("bigint").alias("position")))


# ---------------------------------------------------------------- cleaning

def type_id(group, type_, subtype) -> F.Column:
    """Event-type key: a hash of the triple's JSON (nulls included), identical wherever it is computed."""
    return F.xxhash64(F.to_json(F.struct(group.alias("g"), type_.alias("t"), subtype.alias("s")),
                                {"ignoreNullFields": "false"}))


def transform_staging(raw: DataFrame, gazetteer: DataFrame, country_codes: DataFrame,
                      zero_is_missing: bool = False) -> DataFrame:
    """Clean staging rows: loss, coordinates (gazetteer fill), country, classification, magnitude unit.

    Every step reads the original text columns; one gazetteer join serves both the coordinates and
    the country.
    """
    c = classify_disaster(F.col("disaster_type"))
    cleaned = raw.withColumns({
        "economic_loss_usd": parse_loss(F.col("economic_loss")),
        "disaster_group": c["disaster_group"],
        "class_type": c["disaster_type"],
        "disaster_subtype": c["disaster_subtype"],
        "magnitude_unit_inferred": infer_magnitude_unit(F.col("magnitude_value"), F.col("magnitude_unit"),
                                                        c["disaster_type"]),
    })
    placed = fill_coordinates(attach_place(cleaned, gazetteer), zero_is_missing)
    return attach_country(placed, country_codes).drop("g_latitude", "g_longitude", "g_country_iso2")


def validate(cleaned: DataFrame, stored_facts: DataFrame | None = None) -> DataFrame:
    """Adds reject_reason (first rule that applies) without dropping rows.

    Rules: null event time; an end before the start, where rows have an ``event_time_end``; the key
    (event_time, event_id) already present among earlier rows of the batch or the stored facts.
    Repeated keys are searched on the keys alone, so only rows that share one are shuffled whole.
    """
    ends_early = F.col("event_time_end") < F.col("event_time") if "event_time_end" in cleaned.columns else F.lit(False)
    key = ["event_time", "staging_id"]
    shared = cut_lineage(cleaned.where(F.col("event_time").isNotNull()).groupBy(*key).count().where("count > 1").select(*key))
    out = cleaned.withColumn("_dup_in_batch", F.lit(False))
    if not shared.isEmpty():
        earlier = F.row_number().over(Window.partitionBy(*key).orderBy("ingested_at"))
        out = (out.join(bounded_broadcast(shared), key, "left_anti").unionByName(
            cleaned.join(bounded_broadcast(shared), key, "left_semi").withColumn("_dup_in_batch", earlier > 1)))
    if stored_facts is not None:
        keys = stored_facts.select("event_time", F.col("event_id").alias("staging_id"), F.lit(True).alias("_stored"))
        out = out.join(keys.dropDuplicates(["event_time", "staging_id"]), ["event_time", "staging_id"], "left")
    else:
        out = out.withColumn("_stored", F.lit(None).cast("boolean"))
    reason = (F.when(F.col("event_time").isNull(), F.lit(NULL_EVENT_TIME))
              .when(ends_early, F.lit(END_BEFORE_START))
              .when(F.col("_dup_in_batch") | F.coalesce(F.col("_stored"), F.lit(False)), F.lit(DUPLICATE_KEY)))
    return out.withColumn("reject_reason", reason).drop("_dup_in_batch", "_stored")


# ---------------------------------------------------------------- dimensions

def seed_event_types(spark: SparkSession) -> DataFrame:
    seed = spark.createDataFrame(SEED_EVENT_TYPES, "disaster_group STRING, disaster_type STRING, disaster_subtype STRING")
    return seed.select(type_id(F.col("disaster_group"), F.col("disaster_type"), F.col("disaster_subtype"))
                       .alias("event_type_id"), *TRIPLE, F.lit(True).alias("is_seed"))


def upsert_event_types(dimension: DataFrame, triples: DataFrame) -> DataFrame:
    """The dimension plus every distinct unseen triple (null-safe match); existing ids are kept."""
    distinct = triples.select(*TRIPLE).groupBy(*TRIPLE).agg(F.lit(1).alias("_one")).drop("_one")
    cond = [distinct[c].eqNullSafe(dimension[c]) for c in TRIPLE]
    fresh = distinct.join(dimension.select(*TRIPLE), cond[0] & cond[1] & cond[2], "left_anti")
    new_rows = fresh.select(type_id(F.col("disaster_group"), F.col("disaster_type"), F.col("disaster_subtype"))
                            .alias("event_type_id"), *TRIPLE, F.lit(False).alias("is_seed"))
    return dimension.select("event_type_id", *TRIPLE, "is_seed").unionByName(new_rows)


# ---------------------------------------------------------------- the load

def outcome() -> F.Column:
    """The status of a row of ``validate``."""
    return F.when(F.col("reject_reason").isNull(), F.lit("success")).otherwise(F.lit("error"))


def load_frame(checked: DataFrame, gazetteer: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Everything the load writes but the payloads, one row per row of ``validate``, checkpointed once."""
    cleaned = transform_staging(checked.drop("raw_json"), gazetteer, country_codes)
    ok = F.col("reject_reason").isNull()
    out = cleaned.withColumns({
        "status": outcome(),
        "event_id": F.when(ok, F.col("staging_id")),
        "event_month": F.when(ok, month_date(F.col("event_time"))),
        "event_type_id": F.when(ok, type_id(F.col("disaster_group"), F.col("class_type"), F.col("disaster_subtype"))),
        "magnitude_id": F.when(ok & F.col("magnitude_value").isNotNull(), F.col("staging_id")),
    })
    return cut_lineage(out)


def load_results(frame: DataFrame) -> DataFrame:
    """Per processed row: status, reason and the cleaned fact columns (null for errors)."""
    ok = F.col("status") == "success"

    def keep(c, name=None):
        return F.when(ok, F.col(c)).alias(name or c)

    return frame.select("staging_id", "status", "reject_reason", "event_id", keep("event_time"), "event_month",
                        keep("disaster_group"), keep("class_type", "disaster_type"), keep("disaster_subtype"),
                        keep("fatalities", "fatalities_total"), keep("economic_loss_usd"),
                        keep("affected", "affected_total"), keep("magnitude_value", "magnitude"),
                        keep("magnitude_unit_inferred", "magnitude_unit"),
                        F.when(ok, F.lit(True)).alias("is_master_event"))


def location_assignments(frame: DataFrame, radius_m: float = 1_000.0, existing: DataFrame | None = None) -> DataFrame:
    """snap_locations over the successful rows of a load frame, after the stored locations."""
    reports = frame.where(F.col("status") == "success").select(
        "staging_id", "ingested_at", "latitude", "longitude", "location_text", "country_iso3")
    return snap_locations(reports, radius_m, existing)


def fact_rows(frame: DataFrame, locations: DataFrame) -> DataFrame:
    ok = frame.where(F.col("status") == "success")
    return ok.join(locations.select("staging_id", "location_id"), "staging_id", "left").select(
        "event_id", "event_time", F.lit(None).cast("timestamp").alias("event_time_end"), "event_type_id",
        "disaster_group", F.col("class_type").alias("disaster_type"), "disaster_subtype", "location_id",
        "magnitude_id", F.col("fatalities").alias("fatalities_total"), "economic_loss_usd",
        F.col("affected").alias("affected_total"), F.lit(True).alias("is_master_event"),
        F.lit(None).cast("bigint").alias("master_event_id"), F.lit(None).cast("double").alias("confidence_score"),
        "event_month")


def location_rows(locations: DataFrame) -> DataFrame:
    """Location dimension rows of the reports that created a location."""
    return locations.where("created").select(
        "location_id", "location_name", F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("state"), "country_iso3", "latitude", "longitude", "geocoded",
        F.lit(None).cast("string").alias("geocode_confidence"), "created_at")


def magnitude_rows(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("magnitude_id").isNotNull()).select(
        "magnitude_id", "event_id", F.col("magnitude_value").alias("primary_value"),
        F.col("magnitude_unit_inferred").alias("primary_unit"),
        F.lit(None).cast("double").alias("secondary_value"), F.lit(None).cast("string").alias("secondary_unit"))


def audit_rows(frame: DataFrame, batch_id) -> DataFrame:
    """One lineage row per processed row and load: a report that is tried again gets another one."""
    return frame.select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.col("staging_id").alias("source_record_id"),
                        F.col("source_event_id").alias("staging_event_id"), "source_name", F.col("ingested_at").alias("ingest_timestamp"), F.col("raw_json").alias("raw_data"),
                        F.when(F.col("status") == "success", F.lit("processed")).otherwise(F.lit("error"))
                        .alias("processing_status"), F.col("reject_reason").alias("error_message"))


def junction_rows(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("status") == "success").select(
        "event_id", "event_time", F.col("staging_id").alias("source_record_id"),
        F.lit(1.0).alias("contribution_weight"))


def ledger_rows(frame: DataFrame, batch_id) -> DataFrame:
    return frame.select("staging_id", F.lit(batch_id).cast("bigint").alias("batch_id"), "status",
                        F.current_timestamp().alias("processed_at"))


def set_rejected_aside(checked: DataFrame, warehouse: str, batch_id: int = 1) -> None:
    """Marks the rejected rows of ``validate`` as processed: an error audit row each, then a ledger row."""
    rejected = checked.where(F.col("reject_reason").isNotNull()).withColumn("status", F.lit("error"))
    append_new(audit_rows(rejected, batch_id), os.path.join(warehouse, "source_audit_dim"), ["source_record_id", "batch_id"])
    append_new(ledger_rows(rejected, batch_id), os.path.join(warehouse, "load_ledger"), ["staging_id", "batch_id"])


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: str | None = None) -> None:
    """Append the rows whose keys the table at ``path`` does not hold yet (idempotent append).

    The stored table is probed with the batch's keys (broadcast when their count is within the bound),
    so it is scanned but never shuffled, and a key led by the partition column prunes partitions at run
    time; only where it holds some of them - rows of an interrupted run - does the batch pass an anti-join.
    """
    existing = read_or_none(df.sparkSession, path)
    if existing is not None:
        batch_keys = bounded_broadcast(df.select(*keys).distinct())
        repeated = cut_lineage(existing.select(*keys).join(batch_keys, keys, "left_semi"))
        if not repeated.isEmpty():
            df = df.join(bounded_broadcast(repeated), keys, "left_anti").select(*df.columns)
    writer = df.write.mode("append")
    if partition_by:
        # Rebalance on the partition column: rows of one value meet in few files, and adaptive execution
        # splits a value too large for one task into several (no month is written by a single task).
        df = df.hint("rebalance", partition_by)
        writer = df.write.mode("append").partitionBy(partition_by)
    writer.parquet(path)


def rows_to_load(raw: DataFrame, ledger: DataFrame, retry_failed: bool = False) -> DataFrame:
    """The pending rows, or with ``retry_failed`` those whose every earlier attempt failed.

    Whole rows carry payloads, so they are shuffled only where both the tried and the chosen ids are many.
    """
    tried = ledger.select("staging_id")
    if not retry_failed and tried.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        return pending(raw.where("staging_id IS NOT NULL"), F.broadcast(cut_lineage(tried)))
    ids = raw.select("staging_id")
    ids = cut_lineage((failed(ids, ledger) if retry_failed else pending(ids, ledger)).select("staging_id").distinct())
    return raw.join(bounded_broadcast(ids), "staging_id", "left_semi")


def run_load(spark: SparkSession, raw: DataFrame, ledger: DataFrame, gazetteer: DataFrame,
             country_codes: DataFrame, warehouse: str, results_path: str | None = None,
             retry_failed: bool = False) -> DataFrame:
    """Load every pending staging row into the warehouse at ``warehouse``; returns the per-row results.

    With ``retry_failed`` the rows whose every earlier attempt failed are loaded instead of the pending ones.

    With ``results_path`` the results are also appended there, keyed by staging_id, before the ledger.
    Rows already in ``ledger`` or in the warehouse's own ledger are not pending. The ledger is appended
    last, after facts, dimensions, audit and junction rows are written.
    """
    own_ledger_path = os.path.join(warehouse, "load_ledger")
    own = read_or_none(spark, own_ledger_path)
    full_ledger = ledger.select("staging_id", "batch_id", "status", "processed_at")
    if own is not None:
        full_ledger = full_ledger.unionByName(own)
    # Fact keys are staging ids, so a stored fact with a pending row's key was written by an interrupted
    # run of that same row: it is resumed (the keyed appends skip it), not rejected as a duplicate.
    checked = validate(rows_to_load(raw, full_ledger, retry_failed))
    frame = load_frame(checked, gazetteer, country_codes)
    stored_locations = read_or_none(spark, os.path.join(warehouse, "location_dim"))
    locations = cut_lineage(location_assignments(frame, existing=stored_locations))
    types_path = os.path.join(warehouse, "event_type_dim")
    types = read_or_none(spark, types_path)
    types = seed_event_types(spark) if types is None else types
    merged = upsert_event_types(types, frame.where(F.col("status") == "success").select(
        "disaster_group", F.col("class_type").alias("disaster_type"), "disaster_subtype"))
    append_new(merged, types_path, ["event_type_id"])
    append_new(location_rows(locations), os.path.join(warehouse, "location_dim"), ["location_id"])
    append_new(magnitude_rows(frame), os.path.join(warehouse, "magnitude_dim"), ["magnitude_id"])
    # The ledger is written last, so a run that was interrupted takes the same batch number when it is repeated.
    batch = full_ledger.agg(F.coalesce(F.max("batch_id"), F.lit(0)) + 1).first()[0]
    # Audit rows carry the payloads, straight from the staging table.
    append_new(audit_rows(checked.withColumn("status", outcome()), batch), os.path.join(warehouse, "source_audit_dim"), ["source_record_id", "batch_id"])
    # event_month leads the key so the anti-join against stored facts reads only the batch's months.
    append_new(fact_rows(frame, locations), os.path.join(warehouse, "event_fact"),
               ["event_month", "event_id", "event_time"], partition_by="event_month")
    append_new(junction_rows(frame), os.path.join(warehouse, "event_source_junction"),
               ["event_id", "source_record_id"])
    if results_path:
        append_new(load_results(frame), results_path, ["staging_id"])
    append_new(ledger_rows(frame, batch), own_ledger_path, ["staging_id", "batch_id"])
    return load_results(frame)


def ledger_status(raw: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per staging row: was it pending before the run, its latest ledger status, its ledger row count after."""
    latest_before = before.groupBy("staging_id").agg(
        F.max_by("status", F.struct("processed_at", "batch_id")).alias("old_status"))
    counts = after.groupBy("staging_id").agg(F.count(F.lit(1)).alias("ledger_rows"),
                                             F.max_by("status", F.struct("processed_at", "batch_id")).alias("new_status"))
    return (raw.select("staging_id")
            .join(latest_before, "staging_id", "left").join(counts, "staging_id", "left")
            .select("staging_id", F.col("old_status").isNull().alias("was_pending"),
                    F.coalesce("old_status", "new_status").alias("_s"), "new_status",
                    F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"))
            .select("staging_id", "was_pending",
                    F.when(F.col("was_pending"), F.col("new_status")).otherwise(F.col("_s")).alias("status"),
                    "ledger_rows"))


def etl_summary(ledger: DataFrame) -> DataFrame:
    """Per batch: success / error / row counts, distinct ids, ids retried from an earlier batch, time span."""
    first_batch = F.min("batch_id").over(Window.partitionBy("staging_id"))
    marked = ledger.withColumn("_first", first_batch)
    return (marked.groupBy("batch_id").agg(
        F.count_if(F.col("status") == "success").alias("success_count"),
        F.count_if(F.col("status") == "error").alias("error_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("staging_id").alias("distinct_staging_ids"),
        F.count_distinct(F.when(F.col("_first") < F.col("batch_id"), F.col("staging_id"))).alias("retried"),
        F.min("processed_at").alias("first_processed_at"), F.max("processed_at").alias("last_processed_at"))
        .orderBy("batch_id"))


def write_facts(facts: DataFrame, path: str) -> None:
    """Write facts partitioned by event_month; rewriting a month replaces it instead of duplicating it.

    Rows are rebalanced on the month, so each month lands in few files, and adaptive execution splits a
    month too large for one task; files are sorted by event_time for row-group statistics.
    """
    (facts.hint("rebalance", "event_month").sortWithinPartitions("event_month", "event_time").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_month").parquet(path))
