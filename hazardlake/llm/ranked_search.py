"""The highest-scoring documents for short texts, by branch and bound over trees of shared terms.

Only terms of the items count. Every document is reduced to those it holds, with how often, in order of how many
documents hold them. Within a batch of documents these term lists are put into a tree in which lists that begin alike
share a path. A subtree knows the greatest frequency of every term in it and the least length factor ``m``; no document
below can score more than these two give. The search goes down the tree and leaves out, for each item, the subtrees that
cannot beat the item's worst document so far. Whole documents stay where they are: each task returns its best ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.session import cut_lineage

# Documents that share a tree, documents of a leaf, and levels of a tree.
BATCH_DOCS, LEAF_DOCS, LEVELS = 8_192, 64, 32
# Items searched in one pass over the documents; their terms go to every task.
PASS_ITEMS = 1_024

# Terms are runs of ASCII letters and digits and of anything beyond ASCII; only A-Z are lower-cased.
_TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; a null text has none."""
    return (text or "").encode(errors="replace").translate(_TO_TERMS).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms, repeats included), and the vocabulary's ``terms`` in each text with their ``counts``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, found, counts = [], [0], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                found.extend(held)
                counts.extend(held.values())
                lengths.append(len(words))
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, n long, terms array<int>, counts array<int>")


class Items:
    """What the items of one pass ask for, and the best documents found for each."""

    def __init__(self, items: list[tuple], weights: np.ndarray, vocabulary: dict[bytes, int], k: int):
        self.ids, self.k, self.best = [i for i, _ in items], k, [[] for _ in items]
        self.weights, self.worst = weights, np.ones(len(items), np.int64)
        asked = [Counter(vocabulary[t] for t in ts) for _, ts in items]
        self.terms = [np.fromiter(a, np.int64) for a in asked]
        self.times = [np.fromiter(a.values(), np.int64) for a in asked]
        self.matrix = np.zeros((len(weights), len(items)))
        for i, (t, n) in enumerate(zip(self.terms, self.times)):
            self.matrix[t, i] = n

    def offer(self, i: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.worst[i])
        if len(good):
            self.best[i] = sorted(self.best[i] + list(zip((-scores[good]).tolist(), doc_ids[good].tolist())))[:self.k]
            if len(self.best[i]) == self.k:
                self.worst[i] = -self.best[i][-1][0]


def _worth(tf: np.ndarray, m: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights * (1_000_000_000 * tf // (1_000 * tf + 8 * m))


class TermTree:
    """A batch of documents: ``terms`` (places in ``weights``, most frequent first) and ``counts`` one after the other."""

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        self.n_terms = n_terms
        sizes = np.diff(starts)
        of = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((terms, of))
        terms, counts = terms[order], counts[order]
        # The beginning of every list, by which documents are put in order; a list that ends comes first.
        heads = np.full((len(sizes), LEVELS), -1)
        level = np.arange(len(terms)) - starts[:-1][of]
        heads[of[level < LEVELS], level[level < LEVELS]] = terms[level < LEVELS]
        self.order = np.lexsort(heads.T[::-1])
        self.heads, self.doc_ids, self.m = heads[self.order], doc_ids[self.order], m[self.order]
        self.starts, self.sizes, self.terms, self.counts = starts[:-1][self.order], sizes[self.order], terms, counts

    def _dense(self, lo: int, hi: int) -> np.ndarray:
        """How often each term occurs in each document of a leaf."""
        tf = np.zeros((self.n_terms, hi - lo), np.int64)
        for i in range(lo, hi):
            own = slice(self.starts[i], self.starts[i] + self.sizes[i])
            tf[self.terms[own], i - lo] = self.counts[own]
        return tf

    def build(self, lo: int, hi: int, level: int) -> tuple:
        """The node over documents ``lo`` to ``hi``: they, its children, its greatest frequencies and its least ``m``."""
        while level < LEVELS and hi - lo > LEAF_DOCS and self.heads[lo, level] == self.heads[hi - 1, level]:
            level += 1  # one path as long as all go the same way
        if level == LEVELS or hi - lo <= LEAF_DOCS:
            parts = [self._dense(i, min(i + LEAF_DOCS, hi)).max(axis=1) for i in range(lo, hi, LEAF_DOCS)]
            return lo, hi, [], np.maximum.reduce(parts), self.m[lo:hi].min()
        cuts = [lo, *(np.flatnonzero(np.diff(self.heads[lo:hi, level])) + lo + 1), hi]
        # Small neighbours stay together: their common bound is cheaper than one each.
        kept = [lo]
        for a, b in zip(cuts[1:], cuts[2:]):
            if a - kept[-1] >= LEAF_DOCS // 2 or b - a >= LEAF_DOCS:
                kept.append(a)
        kept.append(hi)
        children = [self.build(a, b, level + 1 if self.heads[a, level] == self.heads[b - 1, level] else LEVELS)
                    for a, b in zip(kept, kept[1:])]
        return lo, hi, children, np.maximum.reduce([c[3] for c in children]), min(c[4] for c in children)

    def search(self, node: tuple, items: Items, active: np.ndarray) -> None:
        """Goes down from a node with the items for which it may hold one of the best documents."""
        lo, hi, children, tf, m = node
        # The float sum may be rounded down; one more is never too little.
        bounds = _worth(tf, m, items.weights).astype(float) @ items.matrix[:, active] * (1 + 1e-12) + 1
        active = active[bounds >= items.worst[active]]
        if not len(active):
            return
        for child in children:
            self.search(child, items, active)
        if not children:
            for a in range(lo, hi, LEAF_DOCS):
                b = min(a + LEAF_DOCS, hi)
                tf = self._dense(a, b)
                for i in active:
                    worth = _worth(tf[items.terms[i]], self.m[a:b], items.weights[items.terms[i], None])
                    items.offer(i, items.times[i] @ worth, self.doc_ids[a:b])


def _search_batches(batches: Iterator[pa.RecordBatch], items: Items, total_docs: int, total_terms: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, BATCH_DOCS):
            part = batch.slice(lo, BATCH_DOCS)
            n, lists = part["n"].to_numpy(), part["terms"]
            m = 100 - 75 + 75 * n * total_docs // total_terms
            starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            tree = TermTree(part["doc_id"].to_numpy(), m, starts, lists.flatten().to_numpy(),
                            part["counts"].flatten().to_numpy().astype(np.int64), len(items.weights))
            tree.search(tree.build(0, len(n), 0), items, np.arange(len(items.ids)))
    rows = [(i, doc, -score) for i, best in zip(items.ids, items.best) for score, doc in best]
    columns = zip(*rows) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])


def _search_pass(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The best documents of every task for some items (id and terms)."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, ts in items for t in ts}))}
    vectors = cut_lineage(term_vectors(docs, vocabulary))
    total_docs, total_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    # Terms are numbered anew, those in most documents first.
    by_use = np.argsort(-held, kind="stable")
    weights = np.array([math.floor(1000 * math.log((2 * total_docs + 2) / (2 * n + 1))) for n in held[by_use].tolist()], np.int64)
    place = np.empty(len(by_use), np.int32)
    place[by_use] = np.arange(len(by_use), dtype=np.int32)
    named = {t: int(place[i]) for t, i in vocabulary.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def renumbered() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms = batch["terms"]
                ends = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
                moved = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place[terms.flatten().to_numpy()]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n"], moved, batch["counts"]], batch.schema.names)

        return _search_batches(renumbered(), Items(items, weights, named, k), total_docs, total_terms)

    return vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. A term weighs the more the fewer documents
    hold it; its frequency in a document counts the less the longer the document is. Equal scores go by ascending
    ``doc_id``. Null and empty texts have no terms and are not found. Repeated rows are documents of their own; rows
    without a ``doc_id`` count in the statistics but are not ranked. The different texts of
    items that share an id are one item; items without an id are left out.
    """
    asked = items.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    asked = cut_lineage(asked)
    passes = asked.count() // PASS_ITEMS + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for i in range(passes):
        part = [(r["item_id"], ts) for r in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect() if (ts := terms(r["text"]))]
        if part:
            found = found.unionByName(_search_pass(docs, part, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
