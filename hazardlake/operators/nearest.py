"""The nearest known place of every point, however far away it is.

Points look for places within a radius, which bounds what each of them meets; those that find none look again within
four times that radius, until all have one. Whatever is found within the radius includes the nearest place, so the
result is exact, also across the antimeridian and at the poles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.geo import MAX_DISTANCE_M, haversine_m
from hazardlake.operators.skew import salted_join
from hazardlake.operators.spatial import with_cell, with_neighbour_cells
from hazardlake.session import cut_lineage
from hazardlake.tables import bounded_broadcast

FIRST_RADIUS_M = 100_000.0


def _best(points: DataFrame, places: DataFrame, radius_m: float) -> DataFrame:
    """The nearest place within the radius, for the points that have one."""
    around = with_neighbour_cells(places.select(F.struct("latitude", "longitude").alias("at"), "place", "latitude", "longitude"),
                                  radius_m).select("at", "place", "cell")
    met = with_cell(points, radius_m).join(bounded_broadcast(around), "cell")
    distance = haversine_m(F.col("latitude"), F.col("longitude"), F.col("at.latitude"), F.col("at.longitude"))
    nearest = F.min(F.struct(F.col("distance_m"), F.col("place")))
    return (met.withColumn("distance_m", distance).where(F.col("distance_m") <= radius_m)
            .groupBy("latitude", "longitude").agg(nearest.alias("nearest")))


def nearest_place(reports: DataFrame, places: DataFrame) -> DataFrame:
    """``staging_id`` with ``name``, ``country_iso3`` and ``distance_m`` of the nearest place.

    ``reports``: staging_id, latitude, longitude; reports without a point on the globe are left out. ``places``: name,
    latitude, longitude, importance, country_iso2, country_iso3. Places at equal distance go by higher importance,
    then smaller name, then smaller country_iso2, null last. Without any place there are no rows.
    """
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    reports = reports.where(on_globe).select("staging_id", "latitude", "longitude")
    # Of the places at one point only the first in order can win.
    order = F.struct((-F.col("importance")).alias("rank"), "name", F.col("country_iso2").isNull().alias("no_code"),
                     "country_iso2", "country_iso3")
    places = cut_lineage(places.where(on_globe).groupBy("latitude", "longitude").agg(F.min(order).alias("place")))
    points = cut_lineage(reports.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n")))
    if places.isEmpty():
        points = points.limit(0)
    left, found, radius = points, [], FIRST_RADIUS_M
    while not left.isEmpty():
        found.append(cut_lineage(_best(left, places, radius)))
        left = cut_lineage(left.join(found[-1], ["latitude", "longitude"], "left_anti"))
        # The last radius reaches round the globe, whatever the rounding.
        radius = radius * 4 if radius * 4 < MAX_DISTANCE_M else 2 * MAX_DISTANCE_M
    if not found:
        return reports.select("staging_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("name", "string"), ("country_iso3", "string"), ("distance_m", "double"))]).limit(0)
    nearest = points.join(reduce(DataFrame.unionByName, found), ["latitude", "longitude"])
    return salted_join(reports, cut_lineage(nearest), ["latitude", "longitude"], "n", "staging_id").select(
        "staging_id", F.col("nearest.place.name").alias("name"), F.col("nearest.place.country_iso3").alias("country_iso3"),
        F.col("nearest.distance_m").alias("distance_m"))
