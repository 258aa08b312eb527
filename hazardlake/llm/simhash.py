"""Near-duplicate detection by SimHash fingerprints within a small bit distance.

Distinct fingerprints are compared exactly, in tiles, by exclusive-or and bit count. Two of them within the
radius differ in at most ``radius`` of ``radius + 2`` segments, so they agree on two segments: tiles are laid
out by every pair of segments, and only fingerprints that agree on one meet. Inside such a cell tiles go by
population count, and a pair of tiles whose population counts differ by more than the radius is skipped. A
crowded cell is cut into a grid of smaller ones, so that no task compares all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.words import as_row
from hazardlake.operators.components import connected_components
from hazardlake.session import cut_lineage

BITS = 64
TILE_ROWS = 512
# Fingerprints of a cell above which it is cut into a grid.
CROWDED_ROWS = 8_192


def _simhash(text: str | None, shingle_words: int) -> int:
    """The bits set in over half of the shingle hashes, as a signed 64-bit number."""
    ws = (text or "").encode(errors="replace").lower().split()  # bytes: only A-Z and ASCII blanks count
    if not ws:
        return 0
    shingles = zip(*[ws[i:] for i in range(shingle_words)]) if len(ws) > shingle_words else [ws]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for lo in range(0, len(hashes), 65_536):
        block = hashes[lo:lo + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of a whole text, from the XXH64 of its word shingles, repeats included.

    A-Z are lower-cased. A text of fewer words than a shingle is one shingle; one without words, or null, has
    fingerprint zero.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _simhash(t, shingle_words)).astype("int64")

    return fingerprints(text)


def _segment_masks(radius: int) -> list[int]:
    """Bit masks, as signed numbers, of every pair out of ``radius + 2`` segments."""
    edges = np.linspace(0, BITS, radius + 3).round().astype(int)
    segments = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(segments, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _lay_out(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint in every cell where it may meet a partner: (cell, ones, fingerprint)."""
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).cast("long").alias("bits")) for i, m in enumerate(_segment_masks(radius))])
    laid = (prints.select("fingerprint", F.explode(masks).alias("mask"))
            .select("fingerprint", F.xxhash64("mask.i", F.col("fingerprint").bitwiseAND(F.col("mask.bits"))).alias("cell")))
    crowded = (laid.groupBy("cell").count().where(F.col("count") > CROWDED_ROWS)
               .select("cell", F.ceil(F.col("count") / (CROWDED_ROWS // 2)).alias("parts")))
    # In a grid of p parts a fingerprint of part k goes to the cells (k, 0) ... (k, p - 1), smaller part first.
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    return (laid.join(crowded, "cell", "left")
            .select("fingerprint", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
            .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                    F.bit_count("fingerprint").alias("ones"), "fingerprint"))


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node that the links a-b connect it with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        step = label.copy()
        np.minimum.at(step, a, low)
        np.minimum.at(step, b, low)
        step = step[step]
        if (step == label).all():
            return label
        label = step


def _link_tiles(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links between fingerprints of a cell, from rows in order of cell and population count.

    Links inside a pair of tiles are thinned to a spanning forest: as many rows as fingerprints, not pairs.
    """
    held = []
    for rows in batches:
        cells, ones, prints = rows["cell"].to_numpy(), rows["ones"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        found = []
        for lo in range(0, len(rows), TILE_ROWS):
            tile = tuple(x[lo:lo + TILE_ROWS] for x in (cells, ones, prints))
            # Rows to come have the same cell and no smaller count, or a later cell: a skipped tile stays skipped.
            held = [t for t in held if t[0][-1] == tile[0][0] and tile[1][0] - t[1][-1] <= radius] + [tile]
            for other in held:
                near = np.bitwise_count(other[2][:, None] ^ tile[2][None, :]) <= radius
                near &= other[0][:, None] == tile[0][None, :]
                a, b = np.nonzero(near)
                both = np.concatenate([other[2], tile[2]])
                label = _forest(len(both), a, b + len(other[2]))
                found.append(np.stack([both, both[label]])[:, both != both[label]])
        links = np.concatenate(found, axis=1).view(np.int64) if found else np.empty((2, 0), np.int64)
        yield pd.DataFrame({"src": links[0], "dst": links[1]})


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints within ``radius`` bits of each other."""
    return (_lay_out(prints, radius).repartition("cell").sortWithinPartitions("cell", "ones")
            .mapInPandas(lambda batches: _link_tiles(batches, radius), "src long, dst long"))


def _components(marked: DataFrame, first: Column, radius: int) -> DataFrame:
    """Each ``fingerprint`` of ``marked`` with its ``component`` and ``first``, an aggregate of its rows."""
    prints = marked.groupBy("fingerprint").agg(first.alias("first"))
    linked = connected_components(fingerprint_links(prints.select("fingerprint"), radius))
    return prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``fingerprint`` and ``component_id``.

    The component of a document is the smallest ``doc_id`` that links of at most ``radius`` bits reach, itself
    included; it is null if all ids reached are null. Texts without words share fingerprint zero and are linked
    like any other. Repeated rows stay.
    """
    marked = cut_lineage(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")))
    members = _components(marked, F.min("doc_id"), radius)
    groups = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(groups, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id, and one row of it.

    Rows are told apart by id and text, so unrelated texts under one id are all kept. Rows without an id are kept:
    nothing names them as copies.
    """
    mark = F.xxhash64("text")
    marked = cut_lineage(docs.select("doc_id", mark.alias("mark"), simhash(F.col("text"), shingle_words).alias("fingerprint")))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "mark")))
    firsts = _components(marked, first, radius).groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    rows = as_row(docs, doc_id=F.col("doc_id"), mark=mark)
    kept = rows.where(F.col("doc_id").isNotNull()).join(firsts, ["doc_id", "mark"]).dropDuplicates(["doc_id", "mark"])
    return kept.unionByName(rows.where(F.col("doc_id").isNull())).select("row.*")
