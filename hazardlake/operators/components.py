"""Connected components of an edge list, by contracting the graph.

In every round each node points to its smallest neighbour, if that is smaller than itself. Following the pointers to
their end merges whole trees of nodes into their smallest one, and only edges between different trees are kept. At
least every two rounds the nodes left are halved, whatever the shape of the graph: a chain of a million nodes takes
some twenty rounds, not a million. Every step is stored, so a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.session import store_round


def _follow(pointers: DataFrame) -> DataFrame:
    """(node, label) with each label replaced by the node where its chain of pointers ends."""
    while True:
        hop = pointers.select(F.col("node").alias("label"), F.col("label").alias("next"))
        ahead = pointers
        for _ in range(3):
            ahead = ahead.join(hop, "label").select("node", F.col("next").alias("label"), (F.col("next") != F.col("label")).alias("moved"))
        ahead = store_round(ahead)
        pointers = ahead.drop("moved")
        if not ahead.where("moved").take(1):
            return pointers


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that appears in ``edges``; component = smallest node id."""
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = store_round(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.select(F.col("a").alias("node"), F.col("b").alias("label")).limit(0)
    merged = []
    while both.take(1):
        smallest = F.least(F.min("b"), F.first("a")).alias("label")
        merged.append(_follow(store_round(both.groupBy(F.col("a").alias("node")).agg(smallest))))
        from_a, from_b = (merged[-1].select(F.col("node").alias(end), F.col("label").alias(f"to_{end}")) for end in "ab")
        both = store_round(both.join(from_a, "a").join(from_b, "b").where("to_a <> to_b")
                           .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    for i, step in enumerate(merged):
        later = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = labels.join(later, "label", "left").select("node", F.coalesce("next", "label").alias("label")) if i else step
    return store_round(labels.select("node", F.col("label").alias("component")))
