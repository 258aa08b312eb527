"""Location snapping: reuse a known location within a radius or create one, first writer wins.

Processing reports one at a time in arrival order - take the earliest created location within the
radius, else create one at the report's own point - is a sequential loop. Whether a point creates a
location depends only on earlier points around it, so distant places are decided at once: points are
laid in cubes as wide as the radius, and the first open point of a cube creates a location when no cube
around it holds an earlier open point. The open points it reaches never create one. Every round decides
at least the earliest open point; each round is checkpointed to cut lineage.

Neighbouring cubes meet in tiles, blocks of cubes wide enough that most cubes have all their neighbours in
one tile. Created locations lie further apart than the radius, so a tile meets a bounded number of them however
many points it holds: no pairs of points are built, and a report takes its location, name included, from the
list of its tile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.geo import are_neighbours, grid_cell, grid_tile, haversine_m, neighbour_cells, tiles_around
from hazardlake.operators.skew import salted_join
from hazardlake.operators.spatial import within_radius
from hazardlake.session import cut_lineage

SNAP_RADIUS_M = 1_000.0
POINT = ["latitude", "longitude"]


def nearest_known(probes: DataFrame, locations: DataFrame, radius_m: float = SNAP_RADIUS_M) -> DataFrame:
    """For each probe (staging_id, latitude, longitude): the smallest location_id within the radius, and its distance.

    Probes without a match get nulls. Probes at one point are matched once.
    """
    points = cut_lineage(probes.groupBy(*POINT).agg(F.count(F.lit(1)).alias("n")))
    near = within_radius(locations.select("location_id", *POINT), points.select(*POINT), radius_m)
    best = near.groupBy(*[F.col(f"t_{c}").alias(c) for c in POINT]).agg(
        F.min(F.struct(F.col("p_location_id").alias("location_id"), "distance_m")).alias("m"))
    matched = cut_lineage(points.join(best, POINT, "left"))
    return salted_join(probes.select("staging_id", *POINT), matched, POINT, "n", "staging_id").select(
        "staging_id", F.col("m.location_id").alias("location_id"), F.col("m.distance_m").alias("distance_m"))


def _location(created_at: str, location_id: str) -> F.Column:
    """A location as one value; the smallest is the earliest created."""
    return F.struct(F.col(created_at).alias("created_at"), F.col(location_id).alias("location_id"), *POINT,
                    "location_name", "country_iso3")


def _near_tiles(rows: DataFrame) -> DataFrame:
    """``rows`` once for each ``tile`` that holds a cube around their ``cell``."""
    return rows.withColumn("tile", F.explode(tiles_around(F.col("cell"))))


def _first_around(points: DataFrame) -> DataFrame:
    """The points that come first in their cube and in all cubes around it, as ``location`` and ``cell``."""
    firsts = _near_tiles(points.groupBy("cell").agg(F.min("own").alias("location")))
    together = firsts.groupBy("tile").agg(F.collect_list(F.struct("location", "cell")).alias("firsts"))

    def comes_first(at):
        around = F.filter("firsts", lambda other: are_neighbours(at["cell"], other["cell"]))
        return (grid_tile(at["cell"]) == F.col("tile")) & (
            F.array_min(around)["location"]["location_id"] == at["location"]["location_id"])

    return together.select(F.inline(F.filter("firsts", comes_first)))


def _take_earliest(points: DataFrame, locations: DataFrame, radius_m: float) -> DataFrame:
    """Every point with the earliest ``location`` within the radius, null where there is none."""
    # Size estimates do not see that the locations are fanned out; a merge join never broadcasts them.
    near = (_near_tiles(locations.select("location", "cell"))
            .groupBy("tile").agg(F.collect_list(F.struct("location", "cell")).alias("near")).hint("merge"))

    def in_reach(at):
        to = at["location"]
        distance = haversine_m(F.col("latitude"), F.col("longitude"), to["latitude"], to["longitude"])
        return are_neighbours(F.col("cell"), at["cell"]) & (
            (to["location_id"] == F.col("own.location_id")) | (distance <= radius_m))

    return points.drop("location").withColumn("tile", grid_tile(F.col("cell"))).join(near, "tile", "left").select(
        *[c for c in points.columns if c != "location"],
        F.array_min(F.filter("near", in_reach))["location"].alias("location"))


def _stored_around(existing: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """The stored locations in the cubes that the points can reach."""
    known = existing.dropna(subset=POINT).select(_location("created_at", "location_id").alias("location"),
                                                 grid_cell(F.col("latitude"), F.col("longitude"), radius_m).alias("cell"))
    reached = points.select(F.explode(neighbour_cells(F.col("cell"))).alias("cell")).distinct()
    return known.join(reached, "cell", "left_semi")


def _locate(points: DataFrame, radius_m: float) -> DataFrame:
    """The location of every point, created by the points themselves."""
    still_open, created = points, []
    while not still_open.isEmpty():
        created.append(cut_lineage(_first_around(still_open)))
        settled = cut_lineage(_take_earliest(still_open, created[-1], radius_m))
        still_open = settled.where("location IS NULL")
    if len(created) < 2:
        return settled if created else points
    # An earlier location may have been created in a later round, so every point chooses again among all.
    return _take_earliest(points, reduce(DataFrame.unionByName, created), radius_m)


SNAP_COLUMNS = ("staging_id", "location_id", "created", "location_name", "country_iso3", "latitude", "longitude",
                "geocoded")


def snap_locations(reports: DataFrame, radius_m: float = SNAP_RADIUS_M, existing: DataFrame | None = None) -> DataFrame:
    """Assign every report a location, creating one where no earlier location lies within the radius.

    ``reports``: staging_id, ingested_at, latitude, longitude, location_text, country_iso3. Arrival order
    is (ingested_at, staging_id). A report missing a coordinate always creates a location without a point.
    ``existing`` is the stored location dimension (location_id, location_name, country_iso3, latitude,
    longitude, created_at); its locations are earlier than every report and are matched first.
    Returns staging_id, location_id, created, location_name, country_iso3, latitude, longitude, geocoded,
    created_at; location_id is the creating report's staging_id.
    """
    reports = reports.withColumnRenamed("location_text", "location_name")
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    own = _location("ingested_at", "staging_id")
    located = reports.where(has_point)
    # Distinct points, each with its first report; later reports at the same point never create.
    points = cut_lineage(located.groupBy(*POINT).agg(F.min(own).alias("own"), F.count(F.lit(1)).alias("n"))
                         .withColumns({"cell": grid_cell(F.col("latitude"), F.col("longitude"), radius_m),
                                       "location": F.when(F.lit(False), F.col("own"))}))
    if existing is None:
        placed = _locate(points, radius_m)
    else:
        # Points near a stored location reuse it and never create, so they do not block later points.
        matched = cut_lineage(_take_earliest(points, _stored_around(existing, points, radius_m), radius_m))
        placed = matched.where("location IS NOT NULL").unionByName(_locate(matched.where("location IS NULL"), radius_m))
    # Back to the reports; a point holding a large share of them is salted across tasks.
    # Checkpointed: the salted join reads it twice (hot-key scan and join).
    with_point = salted_join(located.select("staging_id", *POINT), cut_lineage(placed.select(*POINT, "n", "location")),
                             POINT, "n", "staging_id").select("staging_id", "location", F.lit(True).alias("geocoded"))
    without_point = reports.where(~has_point).select("staging_id", own.alias("location"), F.lit(False).alias("geocoded"))
    at = F.col("location")
    return with_point.unionByName(without_point).select(
        "staging_id", at["location_id"].alias("location_id"), (F.col("staging_id") == at["location_id"]).alias("created"),
        at["location_name"].alias("location_name"), at["country_iso3"].alias("country_iso3"),
        *[F.when(F.col("geocoded"), at[c]).alias(c) for c in POINT], "geocoded", at["created_at"].alias("created_at"))
