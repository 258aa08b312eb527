"""Joins that stay balanced when one key holds a large share of the rows.

The lookup side carries a row count per key (usually from the aggregation that built it). Keys above a
threshold are "hot": on the many-rows side their rows are spread over ``buckets`` salt values by a hash
of a unique row column, and the lookup row of a hot key is replicated once per salt value. Every other
key keeps salt 0 and a single lookup row, so the join stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 100_000
SALT_BUCKETS = 64


def salted_join(rows: DataFrame, lookup: DataFrame, keys: list[str], count_col: str, row_id: str,
                how: str = "inner", hot_rows: int = HOT_KEY_ROWS, buckets: int = SALT_BUCKETS) -> DataFrame:
    """``rows`` joined to ``lookup`` on ``keys``; hot keys (``count_col`` > ``hot_rows``) are salted.

    ``lookup`` holds one row per key with its row count in ``count_col``; ``row_id`` is a unique column of
    ``rows`` used to spread a hot key's rows. The output has the columns of both sides (keys once), without
    the count and salt.
    """
    hot = lookup.where(F.col(count_col) > hot_rows).select(*keys, F.lit(True).alias("_hot"))
    marked = rows.join(F.broadcast(hot), keys, "left") if _bounded(hot) else rows.join(hot, keys, "left")
    salted_rows = marked.withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(row_id)), F.lit(buckets))).otherwise(F.lit(0))
    ).drop("_hot")
    replicas = F.when(F.col(count_col) > hot_rows, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.withColumn("_salt", F.explode(replicas)).drop(count_col)
    return salted_rows.join(salted_lookup, keys + ["_salt"], how).drop("_salt")


def _bounded(hot: DataFrame, limit: int = 1_000_000) -> bool:
    """Hot keys each hold more than ``HOT_KEY_ROWS`` rows, so there are few of them; check before broadcasting."""
    return hot.limit(limit + 1).count() <= limit
