"""The warehouse rules on made-up tables."""

import os

from hazardlake.plans.rules import check_warehouse


def test_every_rule_counts_its_violations(spark, tmp_path):
    facts = spark.createDataFrame([
        (1, "2024-01-01", None, 7, 1), (2, None, "2024-01-01", 7, None), (3, "2024-01-02", "2024-01-01", 8, 1),
        (4, "2024-01-01", None, 7, 2), (4, "2024-01-01", None, None, 1),
    ], "event_id long, event_time string, event_time_end string, event_type_id long, location_id long").selectExpr(
        "event_id", "CAST(event_time AS timestamp) event_time", "CAST(event_time_end AS timestamp) event_time_end",
        "event_type_id", "location_id")
    types = spark.createDataFrame([(7,)], "event_type_id long")
    places = spark.createDataFrame([(1,), (1,)], "location_id long")
    links = spark.createDataFrame([(1,), (1,), (2,), (4,), (9,)], "event_id long")
    folder = os.path.join(tmp_path, "broken")
    found = {r["rule"]: (r["checked"], r["violations"]) for r in check_warehouse(facts, types, places, links, folder).collect()}
    assert found == {"null_event_time": (5, 1), "end_before_start": (5, 1), "duplicate_key": (5, 2), "unknown_type": (5, 2),
                     "unknown_location": (5, 1), "fact_without_source": (5, 1), "link_without_fact": (5, 1), "duplicate_link": (5, 2)}
    assert spark.read.parquet(folder).count() == sum(n for _, n in found.values())
    empty = check_warehouse(facts.limit(0), types, places, links.limit(0), folder + "-2").collect()
    assert [(r["checked"], r["violations"]) for r in empty] == [(0, 0)] * 8
