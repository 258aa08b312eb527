"""Places named in made-up paragraphs, against a search of every name in every text."""

import os

from pyspark.sql import functions as F

from hazardlake.operators.place_reports import gather_place_reports
from hazardlake.plans import jobs
from hazardlake.tables import read_table

NAMES = ["Port", " Port Élan ", "port élan", "St. Abo (N.)", "Élan", "N.", "-", "", "  ", None, "Élan Bay West", "Bay"]
TEXTS = [
    ("a", "x", "Floods near PORT ÉLAN today; Port is calm."), ("b", "y", "Floods near PORT ÉLAN today; Port is calm."),
    ("a", "x", "floods near PORT ÉLAN today; Port is calm."), ("c", "x", "Ports and Élans, port2, éport"), ("d", "y", "St. Abo (N.)"),
    ("d", "y", "St. Abo (N.)x"), ("e", "y", "Port Élan Bay West"), ("e", "y", "a-b - c"), ("f", "z", "Elan\nport\tÉlan"), ("g", "z", "𝔸 bay"), ("h", "z", ""),
]


def search(rows, names):
    """The expected rows, by looking for each name at each place of each text."""
    names = {n.strip().lower() for n in names if n and n.strip()}
    texts, named = {}, {}
    for url, domain, text in rows:
        texts.setdefault(text, set()).add((url, domain))
    word = lambda c: c.isalpha() or c.isdigit()
    for text in texts:
        low, spans = text.lower(), []
        for n in names:
            at = low.find(n)
            while at >= 0:
                end = at + len(n)
                if not (at and word(low[at - 1])) and not (end < len(low) and word(low[end])):
                    spans.append((at, end, n))
                at = low.find(n, at + 1)
        for a, b, n in spans:
            if not any(c <= a and b <= d and d - c > b - a for c, d, _ in spans):
                named.setdefault(n, set()).add(text)
    return {(n, t, len({u for u, _ in texts[t]}), tuple(sorted({d for _, d in texts[t]})), len(found), len({u for x in found for u, _ in texts[x]}))
            for n, found in named.items() for t in found}


def rows_of(df):
    rows = [(r[0], r[1], r[2], tuple(r[3]), r[4], r[5]) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_places_of_odd_texts(spark):
    paragraphs = spark.createDataFrame(TEXTS, "url string, domain string, text string")
    gazetteer = spark.createDataFrame([(n,) for n in NAMES], "name string")
    assert rows_of(gather_place_reports(paragraphs, gazetteer)) == search(TEXTS, NAMES)
    assert gather_place_reports(paragraphs, gazetteer.limit(0)).count() == 0
    assert gather_place_reports(paragraphs.limit(0), gazetteer).count() == 0


def test_places_of_crawled_pages(spark, data_root):
    folder = os.path.join(data_root, "odd")
    paragraphs = jobs.extract_paragraphs(spark, folder).select("url", "domain", F.explode("paragraphs")).collect()
    names = [r["name"] for r in read_table(spark, folder, "gazetteer").collect()]
    assert rows_of(jobs.gather_place_reports(spark, folder)) == search(paragraphs, names)
