"""Jobs derived from others: dedup outputs, type dimension, fact keys, exports, feed unions and reports."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from hazardlake.plans import jobs
from hazardlake.plans import warehouse as wh
from hazardlake.tables import read_table


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_type_dimension_merge_is_idempotent(spark, sf_small):
    dim = jobs.upsert_event_types(spark, sf_small)
    assert dim.where("is_seed").count() == 20
    assert dim.select("event_type_id").distinct().count() == dim.count()
    raw = read_table(spark, sf_small, "raw_events")
    from hazardlake.functions.classify import classify_disaster
    c = classify_disaster(F.col("disaster_type"))
    triples = raw.select(c["disaster_group"].alias("disaster_group"), c["disaster_type"].alias("disaster_type"),
                         c["disaster_subtype"].alias("disaster_subtype"))
    again = wh.upsert_event_types(dim, triples)
    assert same_rows(again, dim)


def test_fact_keys_point_into_dimensions(spark, sf_small):
    facts = jobs.load_facts(spark, sf_small)
    seed = wh.seed_event_types(spark)
    raw = read_table(spark, sf_small, "raw_events")
    from hazardlake.functions.classify import classify_disaster
    c = classify_disaster(F.col("disaster_type"))
    dim = wh.upsert_event_types(seed, raw.select(c["disaster_group"].alias("disaster_group"),
                                                 c["disaster_type"].alias("disaster_type"),
                                                 c["disaster_subtype"].alias("disaster_subtype")))
    assert facts.join(dim, "event_type_id", "left_anti").count() == 0
    assert facts.select("event_time", "event_id").distinct().count() == facts.count()
    assert facts.where("magnitude_id IS NOT NULL AND magnitude_id <> event_id").count() == 0


def test_export_round_trip(spark, sf_small):
    back = jobs.export_json(spark, sf_small)
    raw = read_table(spark, sf_small, "raw_events")
    cols = [c for c in raw.columns if c not in ("event_time", "ingested_at")]
    assert same_rows(back.select(*cols), raw.select(*cols))
    times = back.select("staging_id", F.to_timestamp("event_time").alias("t"), F.to_timestamp("ingested_at").alias("i"))
    assert same_rows(times, raw.select("staging_id", F.col("event_time").alias("t"), F.col("ingested_at").alias("i")))


def test_union_is_the_sum_of_the_feeds(spark, sf_small):
    as_of = "2026-12-31 00:00:00"
    union = jobs.union_sources(spark, sf_small, as_of=as_of)
    counts = {r[0]: r[1] for r in union.groupBy("source_name").count().collect()}
    assert set(counts) == {"USGS-EARTHQUAKE", "EM-DAT-HDX", "WEB-AI-CRAWLER"}
    packets = jobs.normalize_packets(spark, sf_small, as_of=as_of)
    assert counts["WEB-AI-CRAWLER"] == packets.select("source_event_id").distinct().count()
    profiles = jobs.normalize_profiles(spark, sf_small).drop("resource_name")
    assert counts["EM-DAT-HDX"] == profiles.distinct().count()


def test_ingest_skips_records_already_staged(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_events")
    fresh = jobs.ingest_country_profiles(spark, sf_small)
    key = ["source_event_id", "event_time", "location_text", "disaster_type", "fatalities", "affected", "economic_loss"]
    staged = raw.where("source_name = 'EM-DAT-HDX'").select(*key)
    overlap = fresh.select(*key).join(staged, [fresh[k].eqNullSafe(staged[k]) for k in key], "left_semi")
    assert overlap.count() == 0
    assert fresh.select(*key).distinct().count() == fresh.count()


def test_format_report_text(spark, sf_small):
    report = jobs.format_report(spark, sf_small).collect()
    recent = {r["rank"]: r for r in jobs.recent_events(spark, sf_small, 20).collect()}
    assert [r["rank"] for r in report] == list(range(1, len(recent) + 1))
    for r in report:
        src = recent[r["rank"]]
        assert r["event_time_text"] == src["event_time"].strftime("%Y-%m-%d %H:%M")
        loss = src["economic_loss_usd"]
        if loss is None or loss <= 0:
            assert r["loss_text"] == "-"
        else:
            q = (Decimal(loss) / Decimal(1_000_000)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            assert r["loss_text"] == f"${q}M"


def test_oldest_pending_without_limit_ranks_everything(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_events")
    ledger = read_table(spark, sf_small, "load_ledger")
    pending = wh.pending(raw, ledger)
    ranked = wh.oldest_pending(pending, None)
    first = wh.oldest_pending(pending, 1000)
    assert ranked.count() == pending.count()
    assert same_rows(ranked.where("position <= 1000"), first)
    assert dt.datetime is not None


def test_transform_staging_is_its_steps_joined(spark, sf_small):
    parts = [jobs.parse_loss(spark, sf_small), jobs.geocode(spark, sf_small).drop("geocoded"),
             jobs.resolve_country(spark, sf_small), jobs.classify_disaster(spark, sf_small),
             jobs.infer_magnitude_unit(spark, sf_small)]
    want = parts[0]
    for p in parts[1:]:
        want = want.join(p, "staging_id")
    got = jobs.transform_staging(spark, sf_small)
    assert same_rows(got, want.select(*got.columns))


def test_numbered_paragraphs_follow_pages(spark, sf_small):
    pages = jobs.extract_paragraphs(spark, sf_small)
    numbered = jobs.number_paragraphs(spark, sf_small)
    assert numbered.count() == pages.agg(F.sum("total_paragraphs")).first()[0]
    back = numbered.groupBy("request_id", "rank").agg(
        F.array_sort(F.collect_list(F.struct("position", "text"))).alias("p"))
    rebuilt = back.select("request_id", "rank", F.transform("p", lambda x: x["text"]).alias("paragraphs"))
    assert same_rows(rebuilt, pages.select("request_id", "rank", "paragraphs"))
    assert numbered.where(F.col("paragraph_id") != F.concat(F.lit("PARAGRAPH_"), F.col("position"))).count() == 0


def test_filter_packets_reasons(spark, sf_small):
    as_of = "2026-06-01 00:00:00"
    flagged = jobs.filter_packets(spark, sf_small, as_of=as_of)
    packets = read_table(spark, sf_small, "event_packets")
    assert flagged.count() == packets.count()
    kept = jobs.normalize_packets(spark, sf_small, as_of=as_of)
    assert flagged.where("kept").count() == kept.count()
    assert flagged.where("kept <> (skip_reason IS NULL)").count() == 0
    wrong_type = packets.where("packet_type IS NULL OR packet_type <> 'discrete_disaster_event'").count()
    assert flagged.where("skip_reason = 'packet_type'").count() == wrong_type
