"""Nearest vectors by largest inner product, with a vantage-point tree per shard.

The vectors are dealt to shards by a hash of their id. In a shard each node of the tree halves its vectors by their
distance to one of them, the vantage point, so the triangle inequality bounds how near a query can come to either half.
A leaf is skipped when ``factor`` times that bound exceeds the distance of the worst neighbour held so far: with factor
one the search is exact, with a greater one no neighbour that is missed is nearer than that distance by more than the
factor. An extra component brings all vectors of a shard to one length, which turns the largest inner product into the
least Euclidean distance.

Every shard answers every query, and the best answers are kept. The number of shards grows with the square root of the
vectors, so that what queries and answers add to the shuffle stays in proportion; above ``SHARD_COMPONENTS`` numbers a
shard is split in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_VECTORS = 256
SHARD_COMPONENTS = 1 << 24
# Distinct vectors kept beyond those asked for, so that rounding cannot decide between equal scores.
SPARE = 12


class VantageTree:
    """The vectors of one shard, at most ``k + 1`` copies of each: more could never be among the k nearest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.k = k
        self.vectors, of = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, of.ravel()))
        starts = np.searchsorted(of.ravel()[order], np.arange(len(self.vectors) + 1))
        self.ids, self.starts, self.copies = ids[order], starts[:-1], np.minimum(np.diff(starts), k + 1)
        norms = (self.vectors ** 2).sum(axis=1)
        self.longest = norms.max()
        self.lifted = np.column_stack([self.vectors, np.sqrt(self.longest - norms)])
        self.vantage, self.leaves = [], []
        self._split(np.arange(len(self.vectors)), [])

    def _split(self, rows: np.ndarray, path: list[tuple[int, float, float]]) -> None:
        """Halves ``rows`` by distance; ``path`` has the vantage point and the least and greatest distance so far."""
        if len(rows) <= LEAF_VECTORS:
            self.leaves.append((rows, path))
            return
        node = len(self.vantage)
        self.vantage.append(rows[0])
        far = np.sqrt(np.maximum(2 * self.longest - 2 * self.lifted[rows] @ self.lifted[rows[0]], 0))
        order = np.argsort(far, kind="stable")
        for half in np.array_split(order, 2):
            self._split(rows[half], [*path, (node, far[half[0]], far[half[-1]])])

    def _bounds(self, queries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How near each query can come to any vector of each leaf, at best."""
        far = np.sqrt(np.maximum(lengths[:, None] + self.longest - 2 * queries @ self.vectors[self.vantage].T, 0))
        bounds = np.zeros((len(queries), len(self.leaves)))
        for leaf, (_, path) in enumerate(self.leaves):
            for node, least, greatest in path:
                np.maximum(bounds[:, leaf], np.maximum(far[:, node] - greatest, least - far[:, node]), out=bounds[:, leaf])
        return bounds

    def search(self, query_ids: np.ndarray, queries: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest vectors of each query but its own: query ids, vector ids and scores, ``k`` rows a query at most."""
        lengths = (queries ** 2).sum(axis=1)
        bounds = self._bounds(queries, lengths) if self.vantage else np.zeros((len(queries), 1))
        # Rounding may lift a bound a little above a true distance.
        slack = 1e-7 * np.sqrt(self.longest + lengths)
        first = bounds.argmin(axis=1)
        kept = self.k + 1 + SPARE
        scores, found = np.full((len(queries), kept), -np.inf), np.zeros((len(queries), kept), np.int64)

        def visit(leaf: int, who: np.ndarray) -> None:
            rows = self.leaves[leaf][0]
            both = np.column_stack([scores[who], queries[who] @ self.vectors[rows].T])
            names = np.column_stack([found[who], np.broadcast_to(rows, (len(who), len(rows)))])
            best = np.argpartition(-both, kept - 1, axis=1)[:, :kept]
            scores[who], found[who] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)

        for leaf in range(len(self.leaves)):
            visit(leaf, np.flatnonzero(first == leaf))
        for leaf in range(len(self.leaves)):
            worst = np.sqrt(np.maximum(lengths + self.longest - 2 * scores.min(axis=1), 0))
            visit(leaf, np.flatnonzero((first != leaf) & (factor * (bounds[:, leaf] - slack) <= worst)))

        # Exact scores of what was found, in the same order of additions everywhere, then all its copies.
        who, place = np.nonzero(scores > -np.inf)
        rows = found[who, place]
        exact = (self.vectors[rows] * queries[who]).sum(axis=1)
        copies = self.copies[rows]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        who, exact, ids = np.repeat(who, copies), np.repeat(exact, copies), self.ids[np.repeat(self.starts[rows], copies) + nth]
        other = ids != query_ids[who]
        who, exact, ids = who[other], exact[other], ids[other]
        order = np.lexsort((ids, -exact, who))
        who, exact, ids = who[order], exact[order], ids[order]
        near = np.arange(len(who)) - np.searchsorted(who, who) < self.k
        return query_ids[who[near]], ids[near], exact[near]


def _usable(vector: Column) -> Column:
    """Whether a vector can be compared: it has numbers, all finite, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _answer(batches: Iterator[pa.RecordBatch], k: int, factor: float) -> Iterator[pa.RecordBatch]:
    """Answers the queries of each shard, which follow its vectors."""
    shard, held, tree = None, [], None
    for batch in batches:
        keys = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "shard", "asks")])
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)] if len(keys) else []
        for lo, hi in zip(edges, edges[1:]):
            size, _, asks = keys[lo]
            if shard != tuple(keys[lo][:2]):
                shard, held, tree = tuple(keys[lo][:2]), [], None
            ids = batch["id"].slice(lo, hi - lo).to_numpy()
            vectors = batch["vector"].slice(lo, hi - lo).flatten().to_numpy().reshape(-1, size)
            if not asks:
                held.append((ids, vectors))
                continue
            if tree is None and held:
                tree, held = VantageTree(*map(np.concatenate, zip(*held)), k), []
            if tree is not None:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in tree.search(ids, vectors, factor)], ["query_id", "vec_id", "score"])


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, factor: float = 1.1) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables need ``vec_id`` and ``embedding``. Equal scores go to the smaller id; a query never finds its own id, and
    finds all others where they are fewer than ``k``. Vectors that are null, empty, zero or hold a null or non-finite
    number take no part, nor do rows without an id; vectors of different lengths never meet. Ids are taken to be unique:
    of rows that share one, any may answer for it.
    """
    def ready(rows: DataFrame) -> DataFrame:
        usable = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
        return usable.select(F.size("embedding").alias("size"), F.col("vec_id").cast("long").alias("id"),
                             F.col("embedding").cast("array<double>").alias("vector"))

    there = ready(vectors)
    n, components = there.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = int(max(1, np.ceil(np.sqrt(n) / 32), np.ceil(components / SHARD_COMPONENTS)))
    dealt = there.select("size", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asked = ready(queries).dropDuplicates(["id"]).select(
        "size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.lit(True).alias("asks"), "id", "vector")
    answers = (dealt.unionByName(asked).repartition("size", "shard").sortWithinPartitions("size", "shard", "asks")
               .mapInArrow(lambda batches: _answer(batches, k, factor), "query_id long, vec_id long, score double"))
    once = answers.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
