"""Warehouse load, staging and streams: reruns converge, streams equal batch, plans stay distributed."""

import os

import pytest
from pyspark.sql import functions as F

from hazardlake.plans import jobs
from hazardlake.plans import warehouse as wh
from hazardlake.session import fresh_folder
from hazardlake.streaming import streams
from hazardlake.tables import read_table

TABLES = ["event_fact", "event_type_dim", "location_dim", "magnitude_dim", "source_audit_dim",
          "event_source_junction", "load_ledger"]


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _inputs(spark, d):
    return [read_table(spark, d, t) for t in ("raw_events", "load_ledger", "gazetteer", "country_codes")]


def test_load_rerun_converges(spark, sf_small):
    raw, ledger, gz, codes = _inputs(spark, sf_small)
    warehouse = fresh_folder(spark, "wh-test")
    first = wh.run_load(spark, raw, ledger, gz, codes, warehouse)
    assert first.count() == wh.pending(raw, ledger).count()
    snapshot = {t: spark.read.parquet(os.path.join(warehouse, t)).drop("processed_at", "ingest_timestamp").cache()
                for t in TABLES}
    for df in snapshot.values():
        df.count()
    again = wh.run_load(spark, raw, ledger, gz, codes, warehouse)
    assert again.count() == 0
    for t in TABLES:
        now = spark.read.parquet(os.path.join(warehouse, t)).drop("processed_at", "ingest_timestamp")
        assert same_rows(now, snapshot[t]), t


def test_a_load_stopped_after_every_write_converges(spark, data_root, monkeypatch):
    """One warehouse, whose load stops after its first write, is run again, stops after its second, and so on."""
    inputs, append = _inputs(spark, os.path.join(data_root, "sf0.001")), wh.append_new
    stopped, clean = fresh_folder(spark, "wh-stop"), fresh_folder(spark, "wh-clean")
    for last in range(1, 8):
        writes = []

        def append_and_stop(*args, **kwargs):
            append(*args, **kwargs)
            writes.append(args[1])
            if len(writes) == last:
                raise InterruptedError

        monkeypatch.setattr(wh, "append_new", append_and_stop)
        with pytest.raises(InterruptedError):
            wh.run_load(spark, *inputs, stopped)
    assert writes[-1].endswith("load_ledger")
    monkeypatch.undo()
    assert wh.run_load(spark, *inputs, stopped).count() == 0 < wh.run_load(spark, *inputs, clean).count()
    for t in TABLES:
        a, b = (spark.read.parquet(os.path.join(w, t)).drop("processed_at", "ingest_timestamp") for w in (stopped, clean))
        assert same_rows(a, b), t


def test_errors_get_audit_and_ledger_rows_only(spark, sf_small):
    results = jobs.run_etl(spark, sf_small)
    errors = results.where("status = 'error'")
    assert errors.where("reject_reason <> 'null_event_time' OR event_id IS NOT NULL").count() == 0
    assert errors.count() == jobs.scan_pending(spark, sf_small).where("event_time IS NULL").count()


def test_stream_etl_equals_batch(spark, sf_small):
    assert same_rows(jobs.stream_etl(spark, sf_small), jobs.run_etl(spark, sf_small))


def test_stream_monthly_equals_batch(spark, sf_small):
    assert same_rows(jobs.stream_monthly(spark, sf_small), jobs.monthly_by_group(spark, sf_small))


def test_stream_packets_equals_batch(spark, sf_small):
    cols = ["source_event_id", "disaster_type", "location_text", "fatalities", "affected", "staging_id"]
    as_of = "2026-12-31 00:00:00"
    stream = jobs.stream_packets(spark, sf_small, as_of=as_of).select(*cols, "event_time")
    batch = jobs.ingest_web_packets(spark, sf_small, as_of=as_of).select(*cols, "event_time")
    assert same_rows(stream, batch)


def test_stream_packets_resumes_from_checkpoint(spark, sf_small, tmp_path):
    from hazardlake.functions.dates import as_of_column
    from hazardlake.streaming import streams
    src = str(tmp_path / "packets")
    packets = read_table(spark, sf_small, "event_packets")
    cut = packets.selectExpr("percentile_approx(to_timestamp(timestamp), 0.5)").first()[0]
    halves = [packets.where(F.to_timestamp("timestamp") < F.lit(cut)),
              packets.where(F.to_timestamp("timestamp") >= F.lit(cut))]
    halves[0].write.parquet(os.path.join(src, "part=0"))
    folder = fresh_folder(spark, "stream-resume")
    target, ckpt = os.path.join(folder, "raw_events"), os.path.join(folder, "ckpt")
    raw = read_table(spark, sf_small, "raw_events")
    as_of = as_of_column("2026-12-31 00:00:00")
    streams.stream_packets(spark, os.path.join(src, "*", "*.parquet"), raw, target, ckpt, as_of)
    halves[1].write.parquet(os.path.join(src, "part=1"))
    streams.stream_packets(spark, os.path.join(src, "*", "*.parquet"), raw, target, ckpt, as_of)
    got = spark.read.parquet(target)
    assert got.count() == got.select("source_event_id").distinct().count()
    batch = jobs.ingest_web_packets(spark, sf_small, as_of="2026-12-31 00:00:00")
    assert same_rows(got.select("source_event_id"), batch.select("source_event_id"))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_first_load_shuffles_no_payloads(spark, monkeypatch):
    """More reports than a broadcast may hold, none or one of them tried before."""
    monkeypatch.setattr("hazardlake.tables.BROADCAST_ROW_LIMIT", 10)
    monkeypatch.setattr(wh, "BROADCAST_ROW_LIMIT", 10)
    raw = spark.range(50).select(F.col("id").alias("staging_id"), F.lit("{}").alias("raw_json"))
    for tried in (0, 1):
        chosen = wh.rows_to_load(raw, spark.range(tried).select(F.col("id").alias("staging_id")))
        assert "SortMergeJoin" not in plan_text(chosen)
        assert sorted(r["staging_id"] for r in chosen.collect()) == list(range(tried, 50))


def test_monthly_stream_replays_a_batch_that_was_not_committed(spark, data_root, tmp_path):
    raw, out, checkpoint = os.path.join(data_root, "odd", "raw_events.parquet"), str(tmp_path / "series"), tmp_path / "checkpoint"
    streams.stream_monthly(spark, raw, out, str(checkpoint))
    first = streams.latest_snapshot(spark, out).collect()
    for commit in (checkpoint / "commits").iterdir():  # as if the job had stopped between writing and committing
        commit.unlink()
    streams.stream_monthly(spark, raw, out, str(checkpoint))
    assert sorted(map(repr, streams.latest_snapshot(spark, out).collect())) == sorted(map(repr, first))


def test_streams_read_a_table_of_several_files(spark, data_root, tmp_path):
    whole = os.path.join(data_root, "sf0.001", "raw_events.parquet")
    parts = str(tmp_path / "raw_events.parquet")
    spark.read.parquet(whole).repartition(3).write.parquet(parts)
    series = []
    for i, path in enumerate((whole, parts)):
        out = streams.stream_monthly(spark, path, str(tmp_path / f"series-{i}"), str(tmp_path / f"checkpoint-{i}"), max_files=2)
        series.append(sorted(map(repr, streams.latest_snapshot(spark, out).collect())))
    assert series[0] and series[0] == series[1]
