"""Economic-loss text: parsing to whole US dollars and writing the short K / M / B form."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal (digits with an optional fraction, or a leading-point fraction) with an
# optional exponent. Anything else - currency signs, thousands separators, 'inf', 'nan' - is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed integer with white space around it, the only form the strict parser accepts
# without a suffix.
INTEGER_PATTERN = r"^[ \t\n\r\x0B\f]*[+-]?[0-9]+[ \t\n\r\x0B\f]*$"
# White space as a general-purpose text cleaner strips it: Unicode spaces plus the ASCII separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

_MULTIPLIER = {"K": 1_000.0, "M": 1_000_000.0, "B": 1_000_000_000.0}


def strip_space(c: Column) -> Column:
    """Trim every kind of white space (tabs, newlines, Unicode spaces) from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; the value is worked out once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _multiplier(suffix: Column) -> Column:
    return (F.when(suffix == "K", F.lit(_MULTIPLIER["K"]))
            .when(suffix == "M", F.lit(_MULTIPLIER["M"]))
            .when(suffix == "B", F.lit(_MULTIPLIER["B"])))


def _whole(value: Column) -> Column:
    """A double truncated to 64 bits; null outside the range, whose upper end a double rounds up to 2^63."""
    return F.when(value < F.lit(2.0 ** 63), value.try_cast("bigint"))


def parse_loss(text: Column) -> Column:
    """Free-text loss ('10.5K', '5.2M', '1.5B', '1000') to whole dollars, truncated toward zero.

    Null for null, '', 'None', 'nan', for anything that is not a plain decimal number after an optional
    K / M / B suffix, and for results outside the 64-bit range. The product is taken in double
    precision, so '4.1M' is 4,099,999.
    """
    def dollars(cleaned: Column) -> Column:
        suffix = F.substring(cleaned, -1, 1)
        has_suffix = suffix.isin("K", "M", "B")
        number = F.when(has_suffix, strip_space(F.substring(cleaned, F.lit(1), F.length(cleaned) - 1))).otherwise(cleaned)
        factor = F.when(has_suffix, _multiplier(suffix)).otherwise(F.lit(1.0))
        return _once(number, lambda n: F.when(n.rlike(NUMBER_PATTERN), n.try_cast("double") * factor))

    skipped = text.isNull() | text.isin("", "None", "nan")
    return F.when(~skipped, _once(_once(F.upper(strip_space(text)), dollars), _whole))


def parse_loss_rounded(text: Column) -> Column:
    """The strict variant: rounds half to even, needs an integer when there is no suffix.

    The suffix is the last character of the untrimmed text, so a trailing blank means no suffix.
    """
    suffix = F.upper(F.substring(text, -1, 1))
    has_suffix = suffix.isin("K", "M", "B")
    rest = F.trim(F.substring(text, F.lit(1), F.length(text) - 1))
    scaled = F.rint(F.when(rest.rlike(NUMBER_PATTERN), rest.try_cast("double")) * _multiplier(suffix))
    plain = F.when(text.rlike(INTEGER_PATTERN), F.trim(text, F.lit(" \t\n\r\x0b\f")).try_cast("bigint"))
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast("bigint"))
            .when(has_suffix, _whole(scaled))
            .otherwise(plain))


def read_number(text: Column) -> Column:
    """Trimmed text read as a decimal number, null when it is not one."""
    t = strip_space(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def read_decimal(text: Column) -> Column:
    """Trimmed text as an exact decimal (38, 10); falls back to the double value for exponent forms."""
    t = strip_space(text)
    return F.when(t.rlike(NUMBER_PATTERN),
                  F.coalesce(t.try_cast("decimal(38,10)"), t.try_cast("double").try_cast("decimal(38,10)")))


def profile_damage(adjusted: Column, original: Column) -> Column:
    """Damage in dollars: the adjusted figure when it is a non-zero number, else the original one."""
    adj = read_decimal(adjusted)
    return F.when(adj.isNotNull() & (adj != 0), adj).otherwise(read_decimal(original))


def format_loss(damage: Column) -> Column:
    """Short form with two decimals rounded half up: '1.23B', '2.50M', '1.13K', '12.00'."""
    d = damage.cast("decimal(38,10)")

    def two(x: Column, digits: int = 0) -> Column:
        """x / 10^digits with two decimals: rounded once, on the exact value, then shifted."""
        return (F.round(x, 2 - digits).cast("decimal(38,2)") / F.lit(10 ** digits)).cast("decimal(38,2)").cast("string")

    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d >= 1_000_000_000, F.concat(two(d, 9), F.lit("B")))
            .when(d >= 1_000_000, F.concat(two(d, 6), F.lit("M")))
            .when(d >= 1_000, F.concat(two(d, 3), F.lit("K")))
            .otherwise(two(d)))


def format_estimate_millions(estimate: Column) -> Column:
    """A loss estimate in millions as shortest round-trip decimal text plus 'M'; 0 or null gives null.

    Spark writes doubles in the shortest form that reads back to the same value; integral values get
    '.0' and exponent forms are expanded to plain decimals.
    """
    shortest = estimate.cast("string")
    exact = F.coalesce(shortest.try_cast("decimal(38,18)").cast("string"), shortest.try_cast("decimal(38,0)").cast("string"))
    text = F.when(shortest.contains("E"), F.coalesce(exact, shortest)).otherwise(shortest)
    text = F.when(text.contains("."), F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")).otherwise(text)
    text = F.regexp_replace(F.regexp_replace(text, r"\.$", ".0"), r"^(-?[0-9]+)$", "$1.0")
    return F.when(estimate.isNotNull() & (estimate != 0), F.concat(text, F.lit("M")))
