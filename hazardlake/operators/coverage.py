"""Stretches of time that no interval covers, found in one ordered sweep over the intervals' ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.session import cut_lineage

_COUNTS = ("cover", "started", "ended")


def find_gaps(intervals: DataFrame, start: Column, end: Column) -> DataFrame:
    """The longest stretches between ``start`` and ``end`` that no usable interval covers.

    ``intervals``: ``since``, ``until`` and ``usable``. Intervals that do not end after they start cover nothing;
    those that touch leave no gap. Returns ``gap_start``, ``gap_end`` and ``failed``, the number of unusable
    intervals that share more than an instant with the gap.

    Instants are sorted by range over all tasks. Each part carries its sums to the parts after it, so that
    neither the sweep nor the count of unusable intervals gathers the intervals or pairs them with gaps.
    """
    inside = intervals.select(F.greatest("since", start).alias("since"), F.least("until", end).alias("until"),
                              F.coalesce("usable", F.lit(False)).alias("usable")).where("since < until")
    mark = lambda at, sign: F.struct(
        F.col(at).alias("at"), F.when(F.col("usable"), sign).otherwise(0).alias("cover"),
        (~F.col("usable") & F.lit(sign > 0)).cast("int").alias("started"),
        (~F.col("usable") & F.lit(sign < 0)).cast("int").alias("ended"), F.col("usable").alias("edge"))
    marks = inside.select(F.inline(F.array(mark("since", 1), mark("until", -1))))
    limits = intervals.sparkSession.range(1).select(F.explode(F.array(start, end)).alias("at"), *[
        F.lit(0).alias(c) for c in _COUNTS], F.lit(True).alias("edge")).where(start < end)
    instants = marks.unionByName(limits).groupBy("at").agg(*[F.sum(c).alias(c) for c in _COUNTS], F.max("edge").alias("edge"))
    placed = cut_lineage(instants.orderBy("at").withColumn("part", F.spark_partition_id()))

    # One row per part: what all parts before it add up to.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("part").agg(*[F.sum(c).alias(c) for c in _COUNTS]).select(
        "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in _COUNTS])
    so_far = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = placed.join(F.broadcast(sums), "part").select(
        "part", "at", "edge", F.col("started").alias("here"),
        *[(F.col(f"{c}_before") + F.sum(c).over(so_far)).alias(c) for c in _COUNTS]).where("edge")
    swept = swept.select("part", "cover", "ended", F.struct("at", (F.col("started") - F.col("here")).alias("started")).alias("edge"))

    # The next edge of a part's last one is the first of a later part.
    after = Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    later = swept.groupBy("part").agg(F.min("edge").alias("first")).select("part", F.min("first").over(after).alias("later"))
    following = F.coalesce(F.lead("edge").over(Window.partitionBy("part").orderBy("edge.at")), F.col("later"))
    return (swept.join(F.broadcast(later), "part").withColumn("next", following)
            .where((F.col("cover") == 0) & F.col("next").isNotNull())
            .select(F.col("edge.at").alias("gap_start"), F.col("next.at").alias("gap_end"),
                    (F.col("next.started") - F.col("ended")).alias("failed")))
