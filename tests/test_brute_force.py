"""Iterative and blocked jobs against plain sequential loops over the same rows."""

import math

import pandas as pd

from hazardlake import reference_sql
from hazardlake.functions.geo import EARTH_RADIUS_M
from hazardlake.plans import jobs
from tests.compare import assert_same, duckdb_result


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def _reports(data_dir):
    sql = reference_sql.all_sql()
    geo = duckdb_result(data_dir, sql["geocode"])
    country = duckdb_result(data_dir, sql["resolve_country"])
    raw = duckdb_result(data_dir, "SELECT staging_id, event_time, ingested_at, location_text, source_name, "
                                  "disaster_type FROM raw_events")
    out = raw.merge(geo, on="staging_id").merge(country, on="staging_id")
    return out[out["event_time"].notna()]


def test_master_election_equals_union_find(spark, sf_small):
    pairs = duckdb_result(sf_small, reference_sql.all_sql()["duplicate_pairs"])
    nodes = duckdb_result(sf_small, "SELECT staging_id AS event_id, event_time FROM raw_events "
                                    "WHERE event_time IS NOT NULL")
    parent = {n: n for n in nodes["event_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(pairs["event_id_a"], pairs["event_id_b"]):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes["root"] = [find(n) for n in nodes["event_id"]]
    groups = nodes.groupby("root")
    cluster_id = groups["event_id"].transform("min")
    size = groups["event_id"].transform("count")
    ordered = nodes.sort_values(["event_time", "event_id"])
    master = ordered.groupby("root")["event_id"].first()
    nodes["master"] = nodes["root"].map(master)
    expected = pd.DataFrame({
        "event_id": nodes["event_id"], "cluster_id": cluster_id, "cluster_size": size,
        "is_master_event": nodes["master"] == nodes["event_id"],
        "master_event_id": pd.Series([None if m == e else int(m) for m, e in zip(nodes["master"], nodes["event_id"])],
                                     dtype=object, index=nodes.index),
    })
    assert_same(jobs.elect_masters(spark, sf_small), expected)


def _expected_masters(data_dir):
    sql = reference_sql.all_sql()
    raw = duckdb_result(data_dir, "SELECT staging_id, event_time, fatalities, affected, source_name FROM raw_events "
                                  "WHERE event_time IS NOT NULL")
    cls = duckdb_result(data_dir, sql["classify_disaster"])
    lossd = duckdb_result(data_dir, sql["parse_loss"])
    unit = duckdb_result(data_dir, sql["infer_magnitude_unit"])
    reports = _reports(data_dir).sort_values(["ingested_at", "staging_id"])
    created, loc_of = [], {}
    for r in reports.itertuples(index=False):
        has_point = not (pd.isna(r.latitude) or pd.isna(r.longitude))
        loc = None
        if has_point:
            loc = next((c for c in created if c[2] is not None
                        and haversine(r.latitude, r.longitude, c[2], c[3]) <= 1000.0), None)
        if loc is None:
            loc = (r.staging_id, r.location_text, r.latitude if has_point else None,
                   r.longitude if has_point else None, None if pd.isna(r.country_iso3) else r.country_iso3)
            created.append(loc)
        loc_of[r.staging_id] = loc
    m = raw.merge(cls, on="staging_id").merge(lossd, on="staging_id").merge(unit, on="staging_id")
    return pd.DataFrame({
        "event_id": m["staging_id"], "event_time": m["event_time"], "event_time_end": None,
        "fatalities_total": m["fatalities"], "economic_loss_usd": m["economic_loss_usd"],
        "affected_total": m["affected"], "disaster_group": m["disaster_group"], "disaster_type": m["disaster_type"],
        "disaster_subtype": m["disaster_subtype"],
        "location_name": [loc_of[i][1] for i in m["staging_id"]], "city": None, "state": None,
        "country_iso3": [loc_of[i][4] for i in m["staging_id"]],
        "latitude": [loc_of[i][2] for i in m["staging_id"]], "longitude": [loc_of[i][3] for i in m["staging_id"]],
        "magnitude": m["magnitude_value"],
        "magnitude_unit": [None if pd.isna(v) else u for v, u in zip(m["magnitude_value"], m["magnitude_unit"])],
        "sources": [[s] for s in m["source_name"]],
    })


def test_snapping_in_two_loads_equals_one(spark, sf_small):
    from pyspark.sql import functions as F

    from hazardlake.operators.locations import SNAP_COLUMNS, snap_locations
    reports = jobs._timed_reports(spark, sf_small).select(
        "staging_id", "ingested_at", "latitude", "longitude", "location_text", "country_iso3").cache()
    cut = reports.selectExpr("percentile_approx(ingested_at, 0.5)").first()[0]
    first = snap_locations(reports.where(F.col("ingested_at") < F.lit(cut))).cache()
    stored = first.where("created").select("location_id", "location_name", "country_iso3", "latitude", "longitude",
                                           "created_at")
    second = snap_locations(reports.where(F.col("ingested_at") >= F.lit(cut)), existing=stored)
    both = first.select(*SNAP_COLUMNS).unionByName(second.select(*SNAP_COLUMNS))
    once = jobs.upsert_locations(spark, sf_small)
    assert both.count() == once.count()
    assert both.exceptAll(once).count() == 0 and once.exceptAll(both).count() == 0
