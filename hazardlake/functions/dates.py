"""Time columns: quake epoch milliseconds, packet start dates, month buckets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with a four-digit year from 0001 on and one- or two-digit month and day, nothing else.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
RELATIVE_PREFIX = "RELATIVE:"
# Epoch milliseconds of 0001-01-01 00:00 and of the last millisecond of 9999, UTC.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def epoch_to_time(millis: Column) -> Column:
    """Epoch milliseconds to a UTC instant; 0 or null means missing, and so does any time outside the years 1 to 9999."""
    ms = millis.cast("bigint")
    return F.timestamp_millis(F.when(ms.between(FIRST_MILLIS, LAST_MILLIS) & (ms != 0), ms))


def as_of_column(as_of=None) -> Column:
    """The instant relative dates are resolved against: a given value, or the query's current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return F.lit(as_of.isoformat(sep=" ")).cast("timestamp")
    return F.lit(str(as_of)).cast("timestamp")


def parse_event_date(text: Column, as_of: Column) -> Column:
    """ISO year-month-day at 00:00 UTC, or 'RELATIVE:today' / 'RELATIVE:yesterday' against ``as_of``.

    Any other relative word gives ``as_of`` itself; the prefix is case-sensitive. Impossible dates (the year 0
    among them), other separators and extra characters give null.
    """
    day = F.to_date(as_of)
    word = F.lower(F.substring(text, len(RELATIVE_PREFIX) + 1, 1 << 30))
    relative = (F.when(word == "today", day.cast("timestamp"))
                .when(word == "yesterday", F.date_sub(day, 1).cast("timestamp"))
                .otherwise(as_of))
    parts = F.split(text, "-")
    iso = F.when(text.rlike(ISO_DATE_PATTERN), F.try_make_timestamp_ntz(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
        F.lit(0), F.lit(0), F.lit(0)).cast("timestamp"))
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast("timestamp"))
            .when(text.startswith(RELATIVE_PREFIX), relative)
            .otherwise(iso))


def month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month."""
    return F.date_trunc("month", ts)


def month_date(ts: Column) -> Column:
    """First day of the UTC calendar month, as a date (the fact partition value)."""
    return F.trunc(F.to_date(ts), "month")
