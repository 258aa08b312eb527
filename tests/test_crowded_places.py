"""Location snapping where thousands of points share a few cubes, against taking the reports one by one."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hazardlake.functions.geo import grid_cell, grid_tile, neighbour_cells
from hazardlake.operators import locations
from hazardlake.operators.locations import SNAP_COLUMNS, snap_locations
from tests.test_brute_force import haversine

SCHEMA = ("staging_id BIGINT, ingested_at TIMESTAMP, latitude DOUBLE, longitude DOUBLE, location_text STRING, "
          "country_iso3 STRING")


def crowded_reports(n):
    """Made-up reports within some 4 km, across the antimeridian; some without a point, some at one point."""
    rng = random.Random(7)
    rows = []
    for i in rng.sample(range(n), n):
        lon = 180 + rng.uniform(-0.02, 0.02)
        lat, lon = 10 + rng.uniform(-0.02, 0.02), lon - 360 if lon > 180 else lon
        if i % 50 == 0:
            lat, lon = 10.0, 180.0
        if i % 97 == 0:
            lat = None
        rows.append((i, datetime(2024, 1, 1) + timedelta(seconds=i // 3), lat, lon, None if i % 5 == 0 else f"place {i}", "AAA"))
    return rows


def one_by_one(rows):
    created, placed = [], set()
    for i, _, lat, lon, name, country in sorted(rows, key=lambda r: (r[1], r[0])):
        near = (c for c in created if lat is not None and haversine(lat, lon, c[3], c[4]) <= 1000)
        at = next(near, None) or (i, name, country, lat, lon if lat is not None else None)
        if at[0] == i and lat is not None:
            created.append(at)
        placed.add((i, at[0], at[0] == i, *at[1:], lat is not None))
    return placed


def test_crowded_cubes_equal_one_by_one(spark):
    rows = crowded_reports(4000)
    found = snap_locations(spark.createDataFrame(rows, SCHEMA)).select(*SNAP_COLUMNS).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == one_by_one(rows)


def test_stored_locations_come_first(spark):
    rows = crowded_reports(1500)
    reports = spark.createDataFrame(rows, SCHEMA)
    early = snap_locations(reports.where("staging_id < 600"))
    both = early.union(snap_locations(reports.where("staging_id >= 600"), existing=early.where("created")))
    assert {tuple(r) for r in both.select(*SNAP_COLUMNS).collect()} == one_by_one(rows)


def test_no_reports(spark):
    assert snap_locations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scattered_points_are_seldom_copied(spark):
    """Every cube around a point lies in a tile that gets the point, and most points go to one or two tiles."""
    at = spark.range(2000).select("id", grid_cell(F.rand(1) * 180 - 90, F.rand(2) * 360 - 180, 1000.0).alias("cell")).localCheckpoint()
    copies = locations._near_tiles(at).select("id", "tile")
    needed = at.select("id", F.explode(neighbour_cells(F.col("cell"))).alias("near")).select("id", grid_tile(F.col("near")).alias("tile"))
    assert sorted(copies.collect()) == sorted(needed.distinct().collect())
    assert copies.count() < 2.5 * at.count()
