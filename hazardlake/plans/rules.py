"""Checks of a stored warehouse: times, unique keys, dimension keys and links to sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_RULES = ("null_event_time", "end_before_start", "duplicate_key", "unknown_type", "unknown_location",
              "fact_without_source")
LINK_RULES = ("link_without_fact", "duplicate_link")


def _marked(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Rows with ``name`` telling whether their key, of one or more columns, occurs in ``keys``."""
    columns = keys.columns
    known = keys.distinct().select(*[F.col(c).alias(f"_{c}") for c in columns], F.lit(True).alias(name))
    same = [rows[c].eqNullSafe(known[f"_{c}"]) for c in columns]
    return (rows.join(known, same, "left").drop(*[f"_{c}" for c in columns])
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)


def _broken(rows: DataFrame, kind: str, rules: dict[str, F.Column]) -> DataFrame:
    names = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))
    return rows.select(F.explode(names).alias("rule"), F.lit(kind).alias("kind"), "event_id", "event_time")


def check_warehouse(facts: DataFrame, event_types: DataFrame, locations: DataFrame, links: DataFrame,
                    quarantine: str) -> DataFrame:
    """How many facts or links break each rule: ``rule``, ``checked``, ``violations``; a rule nobody breaks has 0.

    Every violating row is written with its rule to the new folder ``quarantine``; the tables stay as they are.
    """
    f = _marked(facts, _repeated(facts, "event_time", "event_id"), "repeated")
    f = _marked(f, event_types.select("event_type_id"), "typed")
    f = _marked(f, locations.select("location_id"), "placed")
    f = _marked(f, links.select("event_id"), "linked")
    ends_early = F.coalesce(F.col("event_time_end") < F.col("event_time"), F.lit(False))
    broken_facts = _broken(f, "fact", dict(zip(FACT_RULES, (
        F.col("event_time").isNull(), ends_early, F.col("repeated"), ~F.col("typed"),
        F.col("location_id").isNotNull() & ~F.col("placed"), ~F.col("linked")))))

    n = links.select("event_id", F.lit(None).cast("timestamp").alias("event_time"))
    n = _marked(_marked(n, facts.select("event_id"), "known"), _repeated(links, "event_id"), "repeated")
    broken_links = _broken(n, "link", dict(zip(LINK_RULES, (~F.col("known"), F.col("repeated")))))
    broken_facts.unionByName(broken_links).write.mode("errorifexists").parquet(quarantine)

    spark = facts.sparkSession
    found = spark.read.parquet(quarantine).groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    per_table = [table.agg(F.count(F.lit(1)).alias("checked")).select(F.explode(F.array(*map(F.lit, rules))).alias("rule"), "checked")
                 for table, rules in ((facts, FACT_RULES), (links, LINK_RULES))]
    return per_table[0].unionByName(per_table[1]).join(found, "rule", "left").select(
        "rule", "checked", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def check_folder(spark: SparkSession, warehouse: str, quarantine: str) -> DataFrame:
    """``check_warehouse`` over the tables that a load wrote to the folder ``warehouse``."""
    tables = [spark.read.parquet(os.path.join(warehouse, t)) for t in
              ("event_fact", "event_type_dim", "location_dim", "event_source_junction")]
    return check_warehouse(*tables, quarantine)
