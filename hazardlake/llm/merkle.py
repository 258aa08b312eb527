"""A Merkle manifest of a dataset: one digest for all rows, one per group, and a proof for every row.

Nodes are SHA-256 digests in lower-case hex; a parent hashes its two children, or its only one. The rows of a group form
a tree, and so do the groups' roots. A tree is cut into aligned blocks of ``HEIGHT`` levels. A block is one row of the
manifest: its digests in van Emde Boas order, where the upper half of the levels comes first and each subtree below
follows as a whole, recursively. Address arithmetic finds any node, when a block is built and when siblings are read.
Block roots are the leaves of the next tier, until one block is left.

A proof is text: for each level up to the root ``L`` or ``R``, the side on which the sibling stands, and the sibling's
digest, or ``-`` where there is none. ``fold`` computes the root from a leaf and its proof alone.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardlake.llm.words import as_row
from hazardlake.session import cut_lineage
from hazardlake.tables import bounded_broadcast

# Levels of a block below its root: 4,096 leaves, 256 KB of digests.
HEIGHT = 12
BLOCK_DDL = "tree string, block long, height int, nodes binary, root string"


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: of every field its length in UTF-8 bytes, a colon and its text, or ``-`` for a null."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def address(levels: int, depth, index):
    """Where a complete binary tree of so many levels keeps the node ``index`` of the level ``depth`` below its root.

    ``index`` may be an array. The upper half of the levels comes first, then every subtree below it.
    """
    if levels == 1:
        return index * 0
    upper = levels // 2
    lower = levels - upper
    if depth < upper:
        return address(upper, depth, index)
    below = depth - upper
    return (1 << upper) - 1 + (index >> below) * ((1 << lower) - 1) + address(lower, below, index & ((1 << below) - 1))


@cache
def _places(height: int) -> list[np.ndarray]:
    """The addresses of every level's nodes, leaves first."""
    return [address(height + 1, depth, np.arange(1 << depth)) for depth in range(height, -1, -1)]


def _hash(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def build_block(digests: list[str], height: int) -> np.ndarray:
    """The nodes (32 bytes each) over up to ``2 ** height`` leaves in van Emde Boas order; absent ones are zero."""
    nodes = np.zeros((2 << height, 32), np.uint8)
    for level, places in enumerate(_places(height)):
        if level:
            digests = [_hash("".join(digests[i:i + 2])).hex() for i in range(0, len(digests), 2)]
        nodes[places[:len(digests)]] = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, 32)
    return nodes


def _blocks(leaves: DataFrame) -> DataFrame:
    """The blocks over ``leaves`` (``tree``, ``position``, ``digest``, ``leaves``: how many the tree has)."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        n, first = int(rows["leaves"].iloc[0]), rows.iloc[0]
        height = min(HEIGHT, (n - 1).bit_length())  # a tree of one block ends with its root
        nodes = build_block(rows["digest"].tolist(), height)
        root = nodes[address(height + 1, 0, 0)].tobytes().hex()
        return pd.DataFrame([(first["tree"], first["position"] >> HEIGHT, height, nodes.tobytes(), root)],
                            columns=["tree", "block", "height", "nodes", "root"])

    keyed = leaves.withColumn("block", F.shiftright("position", HEIGHT))
    return cut_lineage(keyed.groupBy("tree", "block").applyInPandas(build, BLOCK_DDL))


def _tiers(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every tier, and each tree's root (``tree``, ``root``)."""
    tiers, roots = [], []
    while True:
        tiers.append(_blocks(leaves))
        counted = tiers[-1].select("tree", F.col("block").alias("position"), F.col("root").alias("digest")).join(
            tiers[-1].groupBy("tree").agg(F.count("*").alias("leaves")), "tree")
        roots.append(counted.where("leaves = 1").select("tree", F.col("digest").alias("root")))
        leaves = counted.where("leaves > 1")
        if leaves.isEmpty():
            return tiers, reduce(DataFrame.unionByName, roots)


def _with_siblings(members: DataFrame, blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``members`` (``tree``, ``position`` and more) with ``proof``: their siblings in the block, then the block's own proof.

    ``above`` has the ``proof`` of every block (``tree``, ``block``) and the ``subroot`` of its tree, which is passed on.
    """
    def read(rows: pa.Table, block: pa.Table) -> pa.Table:
        height, rest, subroot = (block[c][0].as_py() for c in ("height", "proof", "subroot"))
        nodes = np.frombuffer(block["nodes"][0].as_py(), np.uint8).reshape(-1, 32)
        index = rows["position"].to_numpy() & ((1 << HEIGHT) - 1)
        proofs = [""] * rows.num_rows
        for depth in range(height, 0, -1):
            beside = nodes[address(height + 1, depth, index ^ 1)]
            for i, (right, sibling, there) in enumerate(zip(index & 1, beside, beside.any(axis=1))):
                proofs[i] += ("L" if right else "R") + sibling.tobytes().hex() if there else "-"
            index = index >> 1
        return (rows.drop_columns("block").append_column("proof", pa.array([p + rest for p in proofs], pa.string()))
                .append_column("subroot", pa.array([subroot] * rows.num_rows, pa.string())))

    keyed = members.withColumn("block", F.shiftright("position", HEIGHT))
    schema = StructType(members.schema.fields).add("proof", "string").add("subroot", "string")
    return (keyed.groupBy("tree", "block").cogroup(blocks.join(above, ["tree", "block"]).groupBy("tree", "block"))
            .applyInArrow(read, schema))


def _proofs(members: DataFrame, tiers: list[DataFrame], top: DataFrame) -> DataFrame:
    """``members`` with their ``proof`` up to the tree's root and on by ``top`` (``tree``, ``proof``, ``subroot``)."""
    above = top.select("tree", F.lit(0).cast("long").alias("block"), "proof", "subroot")
    for below, blocks in reversed(list(zip(tiers, tiers[1:]))):
        here = blocks.select("tree").distinct()
        inner = below.join(here, "tree", "left_semi").select("tree", F.col("block").alias("position"))
        # What lies above a tree that ends further down is passed on.
        above = cut_lineage(_with_siblings(inner, blocks, above).withColumnRenamed("position", "block")
                            .unionByName(above.join(here, "tree", "left_anti")))
    return _with_siblings(members, tiers[0], above)


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``position`` in their tree, from 0. Only one row per partition and tree meets in a window."""
    placed = cut_lineage(rows.orderBy("tree", *order).withColumn("_part", F.spark_partition_id()))
    counts = placed.groupBy("tree", "_part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    counts = counts.select("tree", "_part", F.sum("n").over(tree).alias("leaves"), F.coalesce(F.sum("n").over(
        tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("_part", "tree").orderBy(*order))
    return placed.join(bounded_broadcast(counts), ["tree", "_part"]).withColumn("position", F.col("before") + inside - 1).drop("_part", "before")


def manifest(rows: DataFrame, group: Column, order: Column, digest: Column) -> DataFrame:
    """One row per row of ``rows``: the input ``row``, its ``leaf``, its group's ``subroot``, the ``root``, and its ``proof``.

    Groups go by UTF-8 bytes, null first; rows of a group by ``order``, nulls first, equal ones by digest, so repeated
    rows have a leaf each. An empty table has no root and gives no rows.
    """
    tree = F.when(group.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), group.cast("string")))
    named = as_row(rows, tree=tree, key=order, digest=digest)
    leaves = cut_lineage(_numbered(named, [F.col("key"), F.col("digest")]))
    if leaves.isEmpty():
        return leaves.select("row", *[F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof")])
    tiers, subroots = _tiers(leaves.select("tree", "position", "digest", "leaves"))
    one_tree = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest"))
    groups = cut_lineage(_numbered(one_tree, [F.col("of")]))
    top_tiers, roots = _tiers(groups.drop("of"))
    root = roots.first()["root"]
    whole = rows.sparkSession.createDataFrame([("", "", root)], "tree string, proof string, subroot string")
    top = _proofs(groups.select("tree", "position", "of", "digest"), top_tiers, whole)
    top = cut_lineage(top.select(F.col("of").alias("tree"), "proof", F.col("digest").alias("subroot")))
    proved = _proofs(leaves.select("tree", "position", "row", F.col("digest").alias("leaf")), tiers, top)
    return proved.select("row", "leaf", "subroot", F.lit(root).alias("root"), "proof")


_STEP = re.compile("([LR]?)([0-9a-f]{64}|-)")


def fold_proof(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for side, sibling in _STEP.findall(proof):
        leaf = _hash(leaf if sibling == "-" else sibling + leaf if side == "L" else leaf + sibling).hex()
    return leaf


def fold(leaf: Column, proof: Column) -> Column:
    """``fold_proof`` of two columns: a row is in the manifest as it was if this gives the root."""
    @F.pandas_udf("string")
    def folded(leaves: pd.Series, proofs: pd.Series) -> pd.Series:
        return pd.Series([fold_proof(a, b) for a, b in zip(leaves, proofs)], dtype=object)

    return folded(leaf, proof)


def siblings(proof: Column) -> Column:
    """The digests of a proof in order, without the marks between them."""
    return F.regexp_replace(proof, "[LR-]", "")
