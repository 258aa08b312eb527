"""Manifests, nearest vectors and ranked documents against plain versions on small rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlake.llm import merkle, ranked_search, vantage_search


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """All levels of a tree, leaves first."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i:i + 2])) for i in range(0, len(last), 2)])
    return levels


def plain_siblings(levels, i):
    found = []
    for level in levels[:-1]:
        found += level[i ^ 1:(i ^ 1) + 1]
        i //= 2
    return found


def test_addresses_fill_a_block_and_keep_subtrees_together():
    for levels in range(1, 11):
        places = [int(a) for d in range(levels) for a in np.atleast_1d(merkle.address(levels, d, np.arange(1 << d)))]
        assert sorted(places) == list(range((1 << levels) - 1))
    assert [int(merkle.address(4, d, i)) for d, i in ((0, 0), (1, 0), (1, 1), (2, 0), (3, 0), (3, 1), (2, 1))] == [0, 1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, height):
    """With blocks of four leaves, groups reach several tiers and end in different ones."""
    monkeypatch.setattr(merkle, "HEIGHT", height)
    sizes = {"a": 37, "b": 1, None: 4, "": 5, "é": 17, "c": 2, "d": 16}
    rows = [(i * 7 % 1000, g, f"text {g} {i}") for g, n in sizes.items() for i in range(n)] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, tree string, row string")
    digest = merkle.leaf_digest(F.col("doc_id"), F.col("row"))
    got = merkle.manifest(docs, F.col("tree"), F.col("doc_id"), digest).withColumn("siblings", merkle.siblings(F.col("proof")))
    got = {(r["row"]["tree"], r["row"]["doc_id"]): r for r in got.withColumn("back", merkle.fold(F.col("leaf"), F.col("proof"))).collect()}

    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for doc_id, group, text in rows:
        groups[group].append((doc_id is not None, doc_id, sha(framed(doc_id) + framed(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    top = plain_tree([trees[g][-1][0] for g in order])
    assert len(got) == len(rows)
    for g in order:
        for i, (_, doc_id, leaf) in enumerate(sorted(groups[g])):
            r = got[g, doc_id]
            assert (r["leaf"], r["subroot"], r["root"], r["back"]) == (leaf, trees[g][-1][0], top[-1][0], top[-1][0])
            assert r["siblings"] == "".join(plain_siblings(trees[g], i) + plain_siblings(top, order.index(g)))


def test_manifest_of_odd_rows(odd_docs, no_docs):
    digest = merkle.leaf_digest(*[F.col(c) for c in odd_docs.columns])
    proved = merkle.manifest(odd_docs, F.col("source"), F.col("doc_id"), digest)
    assert proved.where(merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == odd_docs.count()
    assert proved.where(merkle.fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0
    assert merkle.manifest(no_docs, F.col("source"), F.col("doc_id"), digest).count() == 0


def plain_nearest(rows, k):
    vectors = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    near = {}
    for q in vectors:
        others = [(-float(vectors[q] @ v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        near[q] = [i for _, i in sorted(others)[:k]]
    return near


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vantage_search, "LEAF_VECTORS", 8)
    rng = np.random.default_rng(3)
    centres = rng.integers(-9, 9, (12, 6))
    rows = [(i, (centres[i % 12] + rng.integers(-2, 3, 6)).astype(float).tolist()) for i in range(3_000)]
    rows += [(5_000 + i, rows[7][1]) for i in range(60)]  # one very common vector
    rows += [(6_000, None), (6_001, []), (6_002, [0.0] * 6), (6_003, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (6_004, [math.inf] * 6),
             (6_005, [math.nan] * 6), (6_006, [1.0, 2.0]), (6_007, [2.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 50 = 0 OR vec_id > 5050")
    expected = plain_nearest(rows, 5)
    asked = [r["vec_id"] for r in queries.select("vec_id").collect()]

    def found(factor):
        out = defaultdict(list)
        for r in vantage_search.nearest_vectors(queries, vectors, 5, factor).orderBy("query_id", "rank").collect():
            out[r["query_id"]].append(r["vec_id"])
        return out

    assert found(1.0) == {q: expected[q] for q in asked if expected.get(q)}
    relaxed = found(1.5)
    assert np.mean([len(set(relaxed[q]) & set(expected[q])) / len(expected[q]) for q in asked if expected.get(q)]) > 0.9
    assert vantage_search.nearest_vectors(queries, vectors.limit(0)).count() == 0


def plain_ranks(docs, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    split = lambda t: pattern.findall((t or "").translate(lower))
    held = [(i, split(t)) for i, t in docs]
    held = [(i, Counter(ts), len(ts)) for i, ts in held if ts]
    total, df = sum(n for *_, n in held), Counter(t for _, ts, _ in held for t in ts)
    out = {}
    for item, text in items:
        scored = []
        for i, ts, n in held:
            m = 100 - 75 + 75 * n * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * ts[t] // (1000 * ts[t] + 8 * m))
                        for t in split(text) if t in ts)
            if score > 0 and i is not None:
                scored.append((-score, i))
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_ranked_documents(spark, monkeypatch, odd_docs, no_docs):
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", 4)
    rng = np.random.default_rng(4)
    words = ["The", "of", "É", "été", "x y", "A1"] + [f"w{i}" for i in range(80)]
    text = lambda n: "-".join(rng.choice(words, n, p=(w := 1 / np.arange(1, len(words) + 1)) / w.sum()))
    docs = [(i, text(rng.integers(1, 60))) for i in range(700)] + [(1_000 + i, "the same of all w7") for i in range(50)]
    docs += [(2_000, None), (2_001, ""), (2_002, "?!"), (None, "w7 w7"), (2_003, "w9 " * 20_000)]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, "none of it"), (22, "w7 w7 the"), (23, "zzz"), (22, "w7 w7 the")]
    found = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                         spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found.collect()} == plain_ranks(docs, items[:-1], 10)
    item = spark.createDataFrame([(1, "same word text")], "item_id long, text string")
    assert ranked_search.rank_documents(odd_docs, item).count() > 2
    assert ranked_search.rank_documents(no_docs, item).count() == 0 == ranked_search.rank_documents(odd_docs, item.limit(0)).count()
