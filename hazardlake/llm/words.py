"""Shared text columns of the corpus operators: words, and whole input rows carried under one name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but the ASCII blanks: space, tab, newline, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"
# Numbers that ``running`` combines at a time.
RUN_BLOCK = 256


def words(text: Column) -> Column:
    """The words of a text in order; a null or blank text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def word_count(text: Column) -> Column:
    """How many words a text has, without building them; 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def as_row(df: DataFrame, **derived: Column) -> DataFrame:
    """The input row as one struct ``row`` beside derived columns, so that no column names clash."""
    return df.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in derived.items()])


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often - and in whatever lambda - it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b) -> Column:
    """For each number of an array, all numbers before it combined (their sum), starting from 0; one more for them all.

    Blocks are combined on their own and then with each other, so that long arrays are not copied at every step.
    """
    def scan(xs: Column) -> Column:
        first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("before"))
        return F.aggregate(xs, first, lambda acc, x: F.struct(
            combine(acc["at"], x.cast("long")).alias("at"), F.concat(acc["before"], F.array(acc["at"])).alias("before")))

    def join(blocks: Column) -> Column:
        return bind(scan(F.transform(blocks, lambda b: b["at"])), lambda outer: F.concat(
            F.flatten(F.transform(blocks, lambda b, i: F.transform(b["before"], lambda x: combine(F.get(outer["before"], i), x)))),
            F.array(outer["at"])))

    return bind(numbers, lambda xs: bind(
        F.transform(F.sequence(F.lit(0), F.size(xs), F.lit(RUN_BLOCK)), lambda i: scan(F.slice(xs, i + 1, RUN_BLOCK))), join))
