"""Reading the landed tables of a data folder, and size-checked broadcasting of lookup tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The landed tables this engine reads, one Parquet dataset each.
TABLES = (
    "raw_events", "load_ledger", "quake_responses", "quake_details", "loss_documents",
    "country_profiles", "search_hits", "crawled_pages", "model_responses", "event_packets",
    "gazetteer", "country_codes",
)

# Lookup tables larger than this many rows are joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; beyond the bound the join is a merge join,
    whatever size the planner expects, and adaptive execution splits skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is worked out once per row, also where later steps filter on it or explode it."""
    return df.select("*", F.explode(F.array(value)).alias(name))
