"""Mainshocks and the foreshocks and aftershocks around them.

Quakes are taken by magnitude, largest first. One that belongs to no sequence yet starts its own and takes in the free
quakes inside its window of distance and time, which grows with its magnitude. Whether a quake starts a sequence thus
depends only on larger ones nearby, so distant places are decided at once: space and time are cut into boxes as large as
the largest open window, and the first open quake of a box is a mainshock when no box around it holds an earlier one. No
table of pairs is built, however dense a place is.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hazardlake.functions.geo import EARTH_RADIUS_M, grid_cell, haversine_m, neighbour_cells
from hazardlake.operators.skew import salted_join
from hazardlake.session import cut_lineage, fresh_folder
from hazardlake.tables import bounded_broadcast

DAY_MICROS = 86_400_000_000
# From this magnitude on, the window's length follows another curve, which starts a little lower.
LARGE = 6.5
# Longer than any span between two timestamps, in days.
LONGEST_DAYS = 4_000_000.0


def window_m(magnitude: Column) -> Column:
    """How far a mainshock's sequence reaches, in metres."""
    return F.pow(F.lit(10.0), 0.1238 * magnitude + 0.983) * 1000


def _days_below_large(magnitude: Column) -> Column:
    return F.pow(F.lit(10.0), 0.5409 * magnitude - 0.547)


def window_days(magnitude: Column) -> Column:
    """How long before and after a mainshock its sequence lasts, in days."""
    return F.when(magnitude >= LARGE, F.pow(F.lit(10.0), 0.032 * magnitude + 2.7389)).otherwise(_days_below_large(magnitude))


def _store(quakes: DataFrame, previous: float = math.inf) -> tuple[DataFrame, dict[str, float | None]]:
    """One round's quakes, stored as Parquet by ``stage``, and the largest window still open.

    An open quake has no mainshock yet. A taken one may still pass to a mainshock that is found later but comes before its
    present one. A settled one cannot: its mainshock is larger than ``previous``, the largest magnitude open before the round.

    The window is the largest magnitude of the open quakes and the reach in metres and days of any up to it; the magnitude is
    null when none is open. It is worked out while the quakes are written, which saves reading them once more.
    """
    top = F.max(F.when(F.col("main").isNull(), F.col("magnitude")))
    days = F.greatest(window_days(top), _days_below_large(F.least(top, F.lit(LARGE))))
    largest = Observation()
    measured = quakes.observe(
        largest, top.alias("magnitude"), F.greatest(F.lit(1.0), F.least(window_m(top), F.lit(2 * EARTH_RADIUS_M))).alias("meters"),
        F.greatest(F.lit(0.001), F.least(days, F.lit(LONGEST_DAYS))).alias("days"))
    staged = measured.withColumn("stage", F.when(F.col("main").isNull(), "open").when(
        F.col("main.rank") < F.lit(-previous), "settled").otherwise("taken"))
    path = fresh_folder(quakes.sparkSession, "round")
    staged.write.partitionBy("stage").parquet(path)
    return quakes.sparkSession.read.schema(staged.schema).parquet(path), largest.get


def _around(cell: Column, bucket: Column) -> Column:
    """The box itself and the 80 around it in space and time."""
    return F.flatten(F.transform(F.array(bucket - 1, bucket, bucket + 1), lambda b: F.transform(
        neighbour_cells(cell), lambda c: F.struct(c.alias("cell"), b.alias("bucket")))))


def find_sequences(quakes: DataFrame) -> DataFrame:
    """The mainshock of every quake, its role beside it and the size of the sequence.

    ``quakes``: feature_id (unique), event_time, magnitude, latitude, longitude. Quakes with a null among these, or a
    magnitude that is not a number, are left out. Equal magnitudes are taken by earlier time, then smaller id.
    """
    columns = ["feature_id", "event_time", "magnitude", "latitude", "longitude"]
    turn = F.struct((-F.col("magnitude")).alias("rank"), F.col("event_time").alias("since"), F.col("feature_id").alias("id"),
                    F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    state = quakes.select(*columns).dropna().withColumn("turn", turn)
    state, largest = _store(state.withColumn("main", F.when(F.lit(False), F.col("turn"))))
    settled = []
    while (magnitude := largest["magnitude"]) is not None:
        meters, days = largest["meters"], largest["days"]
        settled.append(state.where("stage = 'settled'"))
        box = F.struct(grid_cell(F.col("latitude"), F.col("longitude"), meters).alias("cell"),
                       F.floor(F.unix_micros("event_time") / F.lit(days * DAY_MICROS)).alias("bucket"))
        boxed = state.where("stage <> 'settled'").withColumn("box", box)
        # Much smaller quakes have much smaller windows; they wait for smaller boxes.
        firsts = boxed.where((F.col("stage") == "open") & (F.col("magnitude") >= magnitude - 1)).groupBy("box").agg(F.min("turn").alias("turn"))
        mains = (firsts.select("turn", "box", F.explode(_around(F.col("box.cell"), F.col("box.bucket"))).alias("near"))
                 .groupBy("near").agg(F.min("turn").alias("first"), F.min(F.when(F.col("box") == F.col("near"), F.col("turn"))).alias("own"))
                 .where(F.col("own") == F.col("first")))
        # Mainshocks of one round are never in neighbouring boxes, so only a few reach into any box.
        reach = mains.select("own", F.explode(_around(F.col("near.cell"), F.col("near.bucket"))).alias("box")).groupBy("box").agg(
            F.collect_list("own").alias("mains"))

        def takes_in(m: Column) -> Column:
            apart = F.abs(F.unix_micros("event_time") - F.unix_micros(m["since"])) / F.lit(float(DAY_MICROS))
            near = haversine_m(m["lat"], m["lon"], F.col("latitude"), F.col("longitude")) <= window_m(-m["rank"])
            return (m["id"] == F.col("feature_id")) | ((m < F.col("turn")) & (apart <= window_days(-m["rank"])) & near)

        found = F.array_min(F.filter("mains", takes_in))
        state, largest = _store(boxed.join(bounded_broadcast(cut_lineage(reach)), "box", "left").select(
            *columns, "turn", F.least("main", found).alias("main")), magnitude)

    members = reduce(DataFrame.unionByName, settled, state).select(
        "feature_id", "event_time", F.col("main.id").alias("mainshock_id"), F.col("main.since").alias("since"))
    # Checkpointed: the salted join reads it more than once.
    sizes = cut_lineage(members.groupBy("mainshock_id").agg(F.count(F.lit(1)).alias("sequence_size"))).withColumn("rows", F.col("sequence_size"))
    role = (F.when(F.col("feature_id") == F.col("mainshock_id"), "mainshock")
            .when(F.col("event_time") < F.col("since"), "foreshock").otherwise("aftershock"))
    return salted_join(members, sizes, ["mainshock_id"], "rows", "feature_id").select(
        "feature_id", "mainshock_id", role.alias("role"), "sequence_size")
