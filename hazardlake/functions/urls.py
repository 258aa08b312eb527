"""Search-result addresses: unwrapping redirect links and reading the authority."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A percent sign that does not start a valid escape; it is kept as written when decoding.
_LONE_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def percent_decode(text: Column, plus_as_space: bool) -> Column:
    """Decode %XX escapes; invalid escapes stay as written. Form decoding also reads '+' as a space."""
    protected = F.regexp_replace(text, _LONE_PERCENT, "%25")
    if not plus_as_space:
        protected = F.regexp_replace(protected, r"\+", "%2B")
    return F.coalesce(F.try_url_decode(protected), text)


def unwrap_redirect(address: Column) -> Column:
    """The target of a redirect search link ('/l/?uddg=<twice-encoded address>&...'), else the address.

    The first non-empty ``uddg`` value of the query is decoded once as a form value and once more as a
    plain percent-encoded string.
    """
    query = F.regexp_replace(address, r"(?s)\A[^?]*\?", "")
    params = F.split(F.when(address.contains("?"), query).otherwise(F.lit("")), "&")
    values = F.filter(F.transform(params, lambda p: F.when(p.startswith("uddg="), F.substring(p, 6, 1 << 30))),
                      lambda v: v.isNotNull() & (v != ""))
    first = F.get(values, 0)
    decoded = percent_decode(percent_decode(first, True), False)
    is_redirect = address.startswith("/l/?") | address.contains("uddg=")
    return F.when(is_redirect & first.isNotNull(), decoded).otherwise(address)


def url_authority(url: Column) -> Column:
    """Text between the first '//' and the next '/', '?' or '#', port and user part included; '' without '//'."""
    return F.regexp_extract(url, r"//([^/?#]*)", 1)
