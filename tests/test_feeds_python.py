"""Packet, profile and web-chain jobs against plain Python over the same rows."""

import datetime as dt
import json
import re

import pandas as pd

from hazardlake.functions.dates import as_of_column
from hazardlake.plans import jobs
from tests.compare import assert_same, duckdb_result
from tests.test_sources import short_loss
from tests.test_web import paragraphs_of, unwrap

AS_OF = dt.datetime(2026, 6, 1, 12, 30)
NOON = dt.datetime(2026, 6, 1)
# Made-up packets: event type and start date as they arrive, then the type and time of the report.
PACKETS = [
    ("quake", "2025-3-7", "Earthquake", dt.datetime(2025, 3, 7)),
    ("TYPHOON", "RELATIVE:today", "Tropical Cyclone", NOON),
    ("flash-flood", "RELATIVE:Yesterday", "Flash-Flood", dt.datetime(2026, 5, 31)),
    ("mudslide", "RELATIVE:last week", "Landslide", AS_OF),
    ("dust storm", "2024-02-29", "Dust Storm", dt.datetime(2024, 2, 29)),
    ("", "2025-12-31", "Unknown", dt.datetime(2025, 12, 31)),
    (None, "1999-01-01", "Unknown", dt.datetime(1999, 1, 1)),
    *[("flood", start, "Flood", None) for start in
      ("2025-02-30", "0000-01-01", "relative:today", "2025/3/1", "25-01-01", "2025-01-01 ", "", None)],
]


def test_places_and_counts_of_all_packets(spark, sf_small):
    p = duckdb_result(sf_small, "SELECT packet_id, spatial.primary_location AS pl, spatial.affected_locations AS al, "
                                "impact.deaths AS d, coalesce(impact.injured, 0) + coalesce(impact.displaced, 0) AS n FROM event_packets")
    places = [r.pl or (list(r.al)[0] if r.al is not None and len(r.al) else "Unknown") for r in p.itertuples()]
    assert_same(jobs.pick_location(spark, sf_small), pd.DataFrame({"packet_id": p["packet_id"], "location_text": places}))
    counts = p[["packet_id"]].assign(fatalities=p["d"].where(p["d"] > 0), affected=p["n"].where(p["n"] > 0))
    assert_same(jobs.impact_counts(spark, sf_small), counts)


def valid_profiles(data_dir):
    p = duckdb_result(data_dir, "SELECT * FROM country_profiles")
    keep = []
    for r in p.itertuples(index=False):
        y = (r.year or "").strip()
        if re.fullmatch(r"[+-]?[0-9]+", y) and r.country not in (None, ""):
            keep.append((r, int(y)))
    return keep


def blank(v):
    return v is None or str(v).strip() == ""


def count_of(v):
    if v is None:
        return None
    t = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return int(float(t))


def test_normalize_profiles_all_rows(spark, sf_small):
    rows = []
    for r, y in valid_profiles(sf_small):
        loc = r.country if blank(r.iso3) else f"{r.country} ({r.iso3})"
        label = "Unknown" if blank(r.type_name) else (r.type_name if blank(r.subtype_name)
                                                      else f"{r.type_name} - {r.subtype_name}")
        code = "UNK" if blank(r.iso3) else r.iso3
        kind = "UNK" if blank(r.type_name) else r.type_name[:3].upper()
        rows.append((r.resource_name, f"EMDAT-{code}-{y}-{kind}", dt.datetime(y, 6, 15), loc, label,
                     count_of(r.total_deaths), count_of(r.total_affected),
                     short_loss(r.damage_adjusted_usd, r.damage_original_usd), "EM-DAT-HDX"))
    expected = pd.DataFrame(rows, columns=["resource_name", "source_event_id", "event_time", "location_text",
                                           "disaster_type", "fatalities", "affected", "economic_loss", "source_name"])
    assert_same(jobs.normalize_profiles(spark, sf_small), expected)


def test_raw_payload_keeps_every_cell(spark, sf_small):
    got = jobs.raw_payload(spark, sf_small).toPandas()
    assert (got["member_count"] == 11).all()
    for r, payload in zip(got.itertuples(index=False), got["raw_json"]):
        doc = json.loads(payload)
        assert doc["year"] == r.year


def hits(data_dir):
    return duckdb_result(data_dir, "SELECT * FROM search_hits")


TRUSTED = ["thehindu.com", "ndtv.com", "indianexpress.com", "hindustantimes.com", "timesofindia.indiatimes.com",
           "ndma.gov.in", "bbc.com", "reuters.com", "aljazeera.com"]


def top_hits(h, max_urls=5):
    out = []
    for rid, g in h.sort_values(["request_id", "rank"]).groupby("request_id"):
        pos = 0
        for r in g.itertuples(index=False):
            addr = r.href if r.href is not None else r.link
            if addr is None:
                continue
            pos += 1
            if pos > max_urls:
                break
            url, dom = unwrap(addr)
            out.append((rid, pos, r.rank, url, dom, r.title or "", r.body or "", any(t in dom for t in TRUSTED)))
    return pd.DataFrame(out, columns=["request_id", "position", "rank", "url", "domain", "title", "snippet",
                                      "is_trusted"])


def test_top_search_hits(spark, sf_small):
    assert_same(jobs.top_search_hits(spark, sf_small), top_hits(hits(sf_small)))


def pages_with_paragraphs(data_dir):
    pages = duckdb_result(data_dir, "SELECT p.request_id, p.rank, p.url, coalesce(h.title, p.title, '') AS title, "
                                    "p.domain, p.html FROM crawled_pages p LEFT JOIN search_hits h "
                                    "USING (request_id, rank) WHERE p.html IS NOT NULL")
    out = []
    for r in pages.itertuples(index=False):
        paras = paragraphs_of(r.html)
        if paras:
            out.append((r.request_id, r.rank, r.url, r.title, r.domain, paras))
    return out


def test_context_batches(spark, sf_small):
    per_req = {}
    for rid, rank, url, title, dom, paras in sorted(pages_with_paragraphs(sf_small), key=lambda x: (x[0], x[1])):
        items = per_req.setdefault(rid, [])
        for i, t in enumerate(paras):
            if len(items) < 50:
                items.append({"url": url, "title": title, "domain": dom, "paragraph_id": f"PARAGRAPH_{i}", "text": t})
    rows = [(rid, len(items), items) for rid, items in per_req.items()]
    got = jobs.context_batches(spark, sf_small)
    parsed = got.toPandas()
    for r in parsed.itertuples(index=False):
        assert json.loads(r.context_json) == [dict(x.asDict()) for x in r.items]
    expected = pd.DataFrame([(rid, n, [tuple(sorted(d.items())) for d in items]) for rid, n, items in rows],
                            columns=["request_id", "paragraph_count", "items"])
    got_rows = pd.DataFrame([(r.request_id, r.paragraph_count, [tuple(sorted(x.asDict().items())) for x in r.items])
                             for r in parsed.itertuples(index=False)], columns=expected.columns)
    assert sorted(map(repr, got_rows.values.tolist())) == sorted(map(repr, expected.values.tolist()))


# A recorded answer: JSON, alone or inside a code fence that starts the text.
ANSWER = re.compile(r"\s*(?:```\s*(?:json)?\s*)?([\[{].*?)\s*(?:```.*)?", re.S | re.I)


def model_rows(data_dir):
    """Request, attempt, place and fields of every event in the recorded answers."""
    answers = duckdb_result(data_dir, "SELECT request_id, attempt, response_text FROM model_responses")
    for rid, attempt, text in answers.itertuples(index=False):
        try:
            found = json.loads(ANSWER.fullmatch(text or "[]")[1])
        except (TypeError, ValueError):  # prose or a cut-off answer
            continue
        for i, event in enumerate(found["events"] if isinstance(found, dict) else found):
            yield rid, attempt, i, event


def of_type(value, kind):
    return value if isinstance(value, kind) else None


def packet_of(rid, attempt, i, e, topic):
    def dflt(k, v):
        return e[k] if k in e else v
    d, inj, dis = [of_type(e.get(k), int) or 0 for k in ("deaths", "injured", "displaced")]
    urls = of_type(e.get("source_urls"), list) or []
    url = urls[0] if urls and urls[0] is not None else ""
    start = dflt("start_date", "RELATIVE:today")
    start = start if isinstance(start, str) or start is None else None
    sev = dflt("severity", "medium")
    sev = sev if isinstance(sev, str) or sev is None else None
    et = dflt("event_type", topic)
    et = et if isinstance(et, str) or et is None else None
    pl = dflt("primary_location", "Unknown")
    pl = pl if isinstance(pl, str) or pl is None else None
    locs = of_type(e.get("affected_locations"), list)
    m = re.search(r"//([^/?#]*)", url)
    return (rid, attempt, i, et, sev, sev, start, of_type(e.get("end_date"), str) is None, pl,
            len(locs) if locs is not None else 0, d, inj, dis, inj + dis, url, m.group(1) if m else "",
            "high" if d > 10 else "normal", start is not None and "RELATIVE:" in start)


def test_build_packets(spark, sf_small):
    topic = hits(sf_small).groupby("request_id")["topic"].min().to_dict()
    rows = [packet_of(rid, a, i, e, topic.get(rid)) for rid, a, i, e in model_rows(sf_small)]
    cols = ["request_id", "attempt", "event_index", "event_type", "severity", "confidence", "start_date",
            "is_ongoing", "primary_location", "num_locations", "deaths", "injured", "displaced", "total_affected",
            "source_url", "source_domain", "priority", "requires_time_normalization"]
    expected = pd.DataFrame(rows, columns=cols)
    got = jobs.build_packets(spark, sf_small)
    assert got.select("packet_id").distinct().count() == got.count()
    assert_same(got.drop("packet_id"), expected)


def test_extraction_funnel(spark, sf_small):
    h = hits(sf_small)
    top = top_hits(h)
    pages = {(r[0], r[1]): len(r[5]) for r in pages_with_paragraphs(sf_small)}
    topic = h.groupby("request_id")["topic"].min().to_dict()
    events = list(model_rows(sf_small))
    # The last attempt counts, also when its answer cannot be read.
    attempts = duckdb_result(sf_small, "SELECT request_id, max(attempt) AS last FROM model_responses GROUP BY 1")
    top_attempt = dict(attempts.itertuples(index=False))
    rows = []
    for rid in sorted(set(h["request_id"])):
        t = top[top["request_id"] == rid]
        searched = len(t)
        crawled = sum((rid, rk) in pages for rk in t["rank"])
        paras = min(50, sum(n for (r, _), n in pages.items() if r == rid))
        ev = [(e, i) for r, a, i, e in events if r == rid and a == top_attempt.get(rid)]
        pk = [packet_of(rid, top_attempt[rid], i, e, topic.get(rid)) for e, i in ev]
        saved = sum(str(p[6]).startswith("RELATIVE:") or not pd.isna(pd.to_datetime(p[6], errors="coerce")) for p in pk)
        rows.append((rid, searched, crawled, searched - crawled, paras, len(ev), len(pk), sum(p[9] for p in pk),
                     saved, len(pk) - saved))
    expected = pd.DataFrame(rows, columns=["request_id", "urls_searched", "urls_crawled", "crawl_errors", "paragraphs",
                                           "events_found", "packets", "total_locations", "records_saved",
                                           "records_skipped"])
    assert_same(jobs.extraction_funnel(spark, sf_small, as_of=AS_OF), expected)
