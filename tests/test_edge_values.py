"""Values at the edges of ranges, roundings and patterns. All are made up for the tests."""

import datetime

import pytest
from hazardlake.operators import web
from hazardlake.plans import jobs
from hazardlake.plans.facts import RECORD_DDL
from hazardlake.sources import profiles


def test_counts_beyond_32_bits_do_not_fail_a_packet(spark):
    answer = '[{"event_type": "flood", "deaths": 3000000000, "injured": 2000000000, "displaced": 2000000000}]'
    events = web.model_events(spark.createDataFrame([("r", 1, answer)], "request_id string, attempt int, response_text string"))
    hits = spark.createDataFrame([("r", "flood")], "request_id string, topic string")
    packet = web.build_packets(events, hits).collect()[0]
    assert packet["deaths"] == packet["total_affected"] == 2**31 - 1 and packet["priority"] == "high"


def test_result_pages_with_attributes_in_any_order(spark):
    page = ("<div class='result x'><a rel=\"nofollow\" class='big result__a' href='http://a.test/1'>One <b>bold</b></a>"
            '<a href="http://a.test/1" class="result__snippet">a <i>b</i> &amp; c</a></div>')
    hit = web.extract_search_hits(spark.createDataFrame([("r", page)], "request_id string, html string")).collect()[0]
    assert (hit["url"], hit["title"], hit["snippet"]) == ("http://a.test/1", "One bold", "a b & c")


def test_raw_payload_keeps_blank_cells(spark):
    row = spark.createDataFrame([("f", *[" "] * 10, None)], profiles.PROFILE_DDL)
    payload = profiles.raw_payload(row).collect()[0]["raw_json"]
    assert payload.startswith('{"year":" "') and payload.endswith(":null}")


def test_newest_events_are_picked_before_their_locations_are_joined(spark, tmp_path):
    """Made-up reports: a place named first by an older report, no point at all, no text, and fewer reports than asked for."""
    def report(i, text, lat, lon):
        return {"staging_id": i, "source_name": "made-up", "event_time": datetime.datetime(2024, 1, i), "location_text": text,
                "latitude": lat, "longitude": lon, "disaster_type": "flood", "ingested_at": datetime.datetime(2024, 2, i)}

    reports = [report(1, "Old name", 1.0, 1.0), report(2, "Elsewhere", 50.0, 9.0), report(3, None, None, None),
               report(4, "Nowhere", None, 2.0), report(5, "New name", 1.001, 1.0)]
    tables = {"raw_events": spark.createDataFrame(reports, f"staging_id BIGINT, {RECORD_DDL}, ingested_at TIMESTAMP"),
              "gazetteer": spark.createDataFrame([], "name STRING, latitude DOUBLE, longitude DOUBLE, country_iso2 STRING, importance DOUBLE"),
              "country_codes": spark.createDataFrame([], "country_iso2 STRING, country_iso3 STRING")}
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    newest = jobs.recent_events(spark, str(tmp_path), 4)
    assert [(r["event_id"], r["location_name"]) for r in newest.collect()] == [(5, "Old name"), (4, "Nowhere"), (3, None), (2, "Elsewhere")]
    assert jobs.format_report(spark, str(tmp_path)).count() == 5
    plan = newest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Join LeftSemi")  # the filter stands below the join with the points
