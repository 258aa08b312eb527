"""Revisions of stored quakes, the warehouse built from all feeds, and country-years compared."""

import datetime
import os

import pandas as pd

from hazardlake.plans import jobs
from hazardlake.tables import read_table
from tests.compare import assert_same

DAY = datetime.datetime(2024, 5, 31)


def test_country_years_equal_a_plain_count(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = read_table(spark, folder, "raw_events").drop("raw_json").toPandas()
    country = jobs.resolve_country(spark, folder).toPandas().drop_duplicates()
    kinds = jobs.classify_disaster(spark, folder).toPandas()[["staging_id", "disaster_type"]].drop_duplicates()
    masters = set(jobs.elect_masters(spark, folder).where("is_master_event").toPandas()["event_id"])
    raw = raw[raw["event_time"].notna()]
    total = raw["source_name"] == "EM-DAT-HDX"
    totals = raw[total].drop_duplicates([c for c in raw.columns if c not in ("staging_id", "ingested_at")])
    rows = pd.concat([totals, raw[~total & raw["staging_id"].isin(masters)]]).drop(columns="disaster_type").merge(country).merge(kinds)
    rows = rows[rows["country_iso3"].notna()].assign(year=lambda d: d["event_time"].dt.year, total=lambda d: d["source_name"] == "EM-DAT-HDX")
    expected = []
    for key, part in rows.groupby(["country_iso3", "year", "disaster_type"]):
        a, b = part[part["total"]], part[~part["total"]]
        deaths = int(a["fatalities"].sum()), int(b["fatalities"].sum())
        expected.append((*key, len(a), deaths[0], len(b), deaths[1], deaths[0] - deaths[1]))
    assert_same(jobs.reconcile_country_years(spark, folder), pd.DataFrame(expected, columns=[
        "country_iso3", "year", "disaster_type", "profile_rows", "profile_fatalities", "event_count", "event_fatalities", "fatalities_gap"]))
