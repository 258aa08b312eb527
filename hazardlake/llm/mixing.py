"""Mixing document sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is the number of words its
source has delivered up to and including it, divided by the source's target. Ordering all documents by
finish time interleaves the sources in proportion to their targets, and cutting that order at the word
budget leaves every source near its target. A source with a target above its size is queued again from the
start, up to ``max_epochs`` times. A source without any words has no target: its documents come once each, spread
evenly over the mix.

Running sums are taken in two levels - inside small cells, and over the table of cell totals - so no task
holds a whole source or the whole order, however uneven the sources are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.llm.words import as_row, word_count
from hazardlake.session import cut_lineage

# Documents per cell of a running sum.
CELL_ROWS = 4_096


def cycled_weights(position: Column, weights: tuple[int, ...] = (5, 2, 1)) -> Column:
    """The weight of the source at a 0-based position, going through ``weights`` again and again."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weigh=cycled_weights, max_epochs: int = 3) -> DataFrame:
    """Adds ``target`` and ``budget`` to one row per source (``source``, ``queue``, ``source_size``).

    The budget is the sum of all sizes. Targets share it by weight, but none goes above ``max_epochs`` times
    its source's size; what is cut off is shared again by weight among the others. Raising one common level
    until the targets fill the budget gives that share: sources reach their limit in order of limit / weight.
    ``weigh`` maps the position of a source (by code point, null last) to its weight.
    """
    everything = Window.partitionBy(F.lit(0))
    in_order = everything.orderBy(F.col("source").isNull(), "source")
    by_limit = everything.orderBy("fills_at", "queue")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (sizes.withColumn("weight", weigh(F.row_number().over(in_order) - 1))
              .withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
              .withColumn("fills_at", F.col("limit") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything)))
    # The level if exactly the sources before this one are at their limit; the first one that its own limit
    # allows is the common level.
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = ranked.withColumn("level", level).withColumn(
        "common", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "queue", "level"))).over(everything))
    target = F.least(F.col("limit"), F.col("weight") * F.coalesce(F.col("common.level"), F.lit(float("inf"))))
    return levelled.select("source", "queue", "source_size", "budget", target.alias("target"))


def _units(docs: DataFrame, seed: int) -> DataFrame:
    """One row per distinct document (id, source and text), with its words and how often the row repeats."""
    queue = F.when(F.col("source").isNull(), F.lit("null")).otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    mark = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    return (docs.select("doc_id", "source", queue.alias("queue"), mark.alias("mark"), word_count(F.col("text")).alias("size"))
            .groupBy("doc_id", "source", "queue", "mark", "size").agg(F.count("*").alias("rows")))


def mix_plan(docs: DataFrame, weigh=cycled_weights, max_epochs: int = 3, seed: int = 42) -> DataFrame:
    """How often the mix takes each document, and when.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Returns one row per distinct document: ``doc_id``,
    ``source``, ``mark`` (hash of id and text), ``rows`` (times the row repeats in the input), ``size`` (words;
    0 for a null text), ``source_size``, ``target`` and ``times`` (the finish times of the copies that the mix
    takes, none to ``max_epochs``). Repeated rows are taken or left together. The shuffle is a hash of id and
    text under ``seed``: reruns and other partitionings give the same mix. An empty table gives an empty plan.
    """
    units = cut_lineage(_units(docs, seed))
    n_cells = units.count() // CELL_ROWS + 1
    units = (units.withColumn("words", F.col("size") * F.col("rows"))
             .withColumn("cell", F.pmod(F.xxhash64("mark", "doc_id"), F.lit(n_cells))))

    cells = units.groupBy("queue", "source", "cell").agg(F.sum("words").alias("cell_words"))
    targets = source_targets(cells.groupBy("source", "queue").agg(F.sum("cell_words").alias("source_size")), weigh, max_epochs)
    earlier = Window.partitionBy("queue").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (cells.drop("source").withColumn("before", F.coalesce(F.sum("cell_words").over(earlier), F.lit(0)))
             .join(targets.drop("source"), "queue").drop("cell_words"))

    in_cell = Window.partitionBy("queue", "cell").orderBy("mark", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = (units.join(cells, ["queue", "cell"])
              .withColumn("delivered", F.col("before") + F.sum("words").over(in_cell)))
    has_words = F.col("target") > 0
    # A source is gone through as often as its target asks for; the last time may be cut off by the budget.
    last_epoch = F.when(has_words, F.least(F.lit(max_epochs - 1), F.floor(F.col("target") / F.col("source_size")))).otherwise(F.lit(0)).cast("int")
    # The budget is spent at finish time 1; documents of sources without words fall anywhere before it.
    finish = F.when(has_words, (F.col("epoch") * F.col("source_size") + F.col("delivered")) / F.col("target")).otherwise(
        F.pmod("mark", F.lit(1 << 30)) / F.lit(float(1 << 30)))
    copies = (queued.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
              .withColumn("finish", finish)
              .withColumn("slice", F.floor(F.col("finish") * n_cells)))

    # The global order by finish time, slice by slice.
    so_far = Window.partitionBy(F.lit(0)).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (copies.groupBy("slice").agg(F.sum("words").alias("slice_words"))
              .select("slice", F.coalesce(F.sum("slice_words").over(so_far), F.lit(0)).alias("ahead")))
    in_slice = (Window.partitionBy("slice").orderBy("finish", "queue", "mark", "doc_id", "epoch")
                .rowsBetween(Window.unboundedPreceding, 0))
    taken = F.col("ahead") + F.sum("words").over(in_slice) <= F.col("budget")
    return (copies.join(slices, "slice").withColumn("taken", taken)
            .groupBy("doc_id", "source", "mark", "rows", "size", "source_size", "target")
            .agg(F.sort_array(F.collect_list(F.when(F.col("taken"), F.col("finish")))).alias("times")))


def mix_documents(docs: DataFrame, weigh=cycled_weights, max_epochs: int = 3, seed: int = 42) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for every copy taken, in the order of the mix."""
    plan = mix_plan(docs, weigh, max_epochs, seed).select(
        F.col("doc_id").alias("of"), F.col("mark").alias("of_mark"), "source", "times").where(F.size("times") > 0)
    rows = as_row(docs, doc_id=F.col("doc_id"), source=F.col("source"),
                  mark=F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")))
    same = ((F.col("mark") == F.col("of_mark")) & F.col("doc_id").eqNullSafe(F.col("of"))
            & rows["source"].eqNullSafe(plan["source"]))
    return (rows.join(plan, same).select("row", F.explode("times").alias("finish"))
            .orderBy("finish").select("row.*"))
