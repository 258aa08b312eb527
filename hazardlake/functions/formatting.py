"""Dashboard text: thousands separators, short money amounts, minute-precision times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_thousands(n: Column) -> Column:
    """Integer with a comma every three digits ('1,234,567')."""
    return F.format_number(n.cast("bigint"), 0)


def _one_decimal(amount: Column, digits: int) -> Column:
    """amount / 10^digits with one decimal: rounded half up once, on the whole number, then shifted."""
    rounded = F.round(amount.cast("decimal(38,0)"), 1 - digits).cast("decimal(38,0)")
    return (rounded / F.lit(10 ** digits)).cast("decimal(38,1)").cast("string")


def billions_text(total: Column) -> Column:
    """'$x.yB' rounded half up for a positive total, else '$0'."""
    return F.when(total > 0, F.concat(F.lit("$"), _one_decimal(total, 9), F.lit("B"))) \
        .otherwise(F.lit("$0"))


def millions_text(amount: Column) -> Column:
    """'$x.yM' rounded half up for a positive amount, else '-'."""
    return F.when(amount > 0, F.concat(F.lit("$"), _one_decimal(amount, 6), F.lit("M"))) \
        .otherwise(F.lit("-"))


def minute_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm")
