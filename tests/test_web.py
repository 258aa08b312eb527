"""Web extraction jobs against plain Python over the same rows."""

import json
import re
from html import unescape
from urllib.parse import unquote

import pandas as pd

from hazardlake.operators import web
from hazardlake.plans import jobs
from tests.compare import assert_same, duckdb_result

HIDDEN = r"(?is)<!--.*?-->|<(script|style|nav|footer|header)\b[^>]*>.*?</\1\s*>"
PARAGRAPH = r"(?is)<p(?:\s[^>]*)?>(.*?)(?=</p\s*>|<p[\s>]|</(?:div|article|section|main|body|html)\s*>|$)"


def paragraphs_of(html):
    """A plain reading by expressions, enough for pages whose elements are not nested in themselves."""
    texts = [" ".join(unescape(re.sub(r"<[^>]*>", "", p)).split()) for p in re.findall(PARAGRAPH, re.sub(HIDDEN, "", html))]
    return [t for t in texts if len(t) > 50]


def test_paragraph_extraction_equals_html_parser(spark, sf_small):
    pages = duckdb_result(sf_small, "SELECT p.request_id, p.rank, p.url, coalesce(h.title, p.title, '') AS title, "
                                    "p.domain, p.html FROM crawled_pages p LEFT JOIN search_hits h "
                                    "USING (request_id, rank) WHERE p.html IS NOT NULL")
    rows = []
    for r in pages.itertuples(index=False):
        paras = paragraphs_of(r.html)
        if paras:
            rows.append((r.request_id, r.rank, r.url, r.title, r.domain, paras, len(paras)))
    expected = pd.DataFrame(rows, columns=["request_id", "rank", "url", "title", "domain", "paragraphs",
                                           "total_paragraphs"])
    assert_same(jobs.extract_paragraphs(spark, sf_small), expected)


# Made-up model answers, and the event types read from them.
ANSWERS = [
    ('[{"event_type": "flood"}, {"event_type": "storm"}]', ["flood", "storm"]),
    ('  {"events": [{"event_type": "quake", "deaths": 3}]}\n', ["quake"]),
    ('```json\n[{"event_type": "flood"}]\n```', ["flood"]),
    ('```\n\n```JSON [{"event_type": "fire"}]```', ["fire"]),
    ('Here it is: ```json [{"event_type": "flood"}]```', []),
    ('[{"event_type": "flood"}, {"event_ty', []),
    ('[{"event_type": 5}, {}]', [None, None]),
    ('{"event_type": "flood"}', []), ("[]", []), ("", []), (None, []), ("```", []),
]


def test_model_answers(spark):
    rows = [(str(i), 1, text) for i, (text, _) in enumerate(ANSWERS)]
    events = web.model_events(spark.createDataFrame(rows, "request_id string, attempt int, response_text string"))
    got = {}
    for r in events.orderBy("event_index").collect():
        got.setdefault(int(r["request_id"]), []).append(r["event_type"])
    assert got == {i: types for i, (_, types) in enumerate(ANSWERS) if types}


def unwrap(address):
    if address is None:
        return None, None
    url = address
    if address.startswith("/l/?") or "uddg=" in address:
        query = address.split("?", 1)[1] if "?" in address else ""
        for part in query.split("&"):
            if part.startswith("uddg=") and part[5:]:
                url = unquote(unquote(part[5:].replace("+", " ")))
                break
    m = re.search(r"//([^/?#]*)", url)
    return url, (m.group(1) if m else "")


def test_unwrap_urls_equal_python(spark, sf_small):
    hits = duckdb_result(sf_small, "SELECT request_id, rank, coalesce(href, link) AS address FROM search_hits")
    rows = [(r.request_id, r.rank, *unwrap(r.address)) for r in hits.itertuples(index=False)]
    expected = pd.DataFrame(rows, columns=["request_id", "rank", "url", "domain"])
    assert_same(jobs.unwrap_urls(spark, sf_small), expected)


def test_contexts_that_need_a_model_call(spark):
    """Made-up requests of two pages each; the context takes two paragraphs, so the page of rank 3 never counts."""
    answers = {"none": [], "fine": [(1, "no", 5), (2, "[]", 5)], "prose": [(1, "[]", 5), (2, "Here: []", 5)], "old": [(3, '{"events": []}', 3)],
               "same time": [(1, "[]", 4)], "null": [(1, None, 9)]}
    pages = [(r, rank, "u", "t", "d", ["text"], 1) for r in answers for rank in (1, 2, 3)]
    fetched = [(r, rank, pd.Timestamp(2024, 1, {1: 1, 2: 4, 3: 9}[rank]).to_pydatetime()) for r in answers for rank in (1, 2, 3)]
    responses = [(r, n, text, pd.Timestamp(2024, 1, day).to_pydatetime()) for r, found in answers.items() for n, text, day in found]
    planned = web.plan_model_calls(
        spark.createDataFrame(pages, "request_id string, rank int, url string, title string, domain string, paragraphs array<string>, total_paragraphs int"),
        spark.createDataFrame(fetched, "request_id string, rank int, fetched_at timestamp"),
        spark.createDataFrame(responses, "request_id string, attempt int, response_text string, responded_at timestamp"), 2)
    assert {r["request_id"]: (r["reason"], r["next_attempt"], r["paragraph_count"]) for r in planned.collect()} == {
        "none": ("unanswered", 1, 2), "prose": ("unusable", 3, 2), "old": ("outdated", 4, 2), "null": ("unusable", 2, 2)}
