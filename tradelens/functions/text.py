"""Text expressions: HTTP dates, display formatting, keyword search and list lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_http_date(c) -> Column:
    """An HTTP date such as 'Mon, 02 Nov 2026 11:04:00 GMT' as a UTC timestamp.

    The weekday is ignored. Text that does not parse gives null. The zone in the
    text fixes the instant, so the session time zone plays no part.
    """
    s = F.trim(_col(c))
    body = F.regexp_extract(s, r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) GMT$", 1)
    return F.when(body != "", F.try_to_timestamp(F.concat(body, F.lit(" +0000")),
                                                 F.lit("dd MMM yyyy HH:mm:ss Z")))


def _exact_tie(x: Column, decimals: int) -> Column:
    """True when the double x lies exactly half-way between two values of `decimals` places.

    A decimal that ends in 5 at place decimals+1 is exactly representable in
    binary only when its scaled integer is a multiple of 5 ** (decimals + 1).
    """
    scale = 10 ** (decimals + 1)
    n = (x * F.lit(float(scale))).try_cast("decimal(38,0)")
    exact = x.try_cast("decimal(38,18)") * scale == n
    return exact & (F.pmod(n, F.lit(10)) == 5) & (F.pmod(n, F.lit(5 ** (decimals + 1))) == 0)


def _fixed_half_away(x: Column, decimals: int) -> Column:
    """Fixed-point text with thousands separators, rounded half away from zero.

    ``format_number`` rounds the exact binary value half to even, which only
    differs from half away from zero at exact ties; those are rounded as
    decimals instead.
    """
    tie_text = F.format_number(F.round(x.try_cast(f"decimal(38,{decimals + 1})"), decimals),
                               decimals)
    return F.when(_exact_tie(x, decimals), tie_text).otherwise(F.format_number(x, decimals))


def thousands_text(c, max_decimals: int = 3) -> Column:
    """Display text of a number: grouped thousands, at most `max_decimals` decimals.

    Rounded half away from zero; trailing zeros and a bare decimal point are
    dropped (1234.5 gives '1,234.5', 0.0004 gives '0'). Null stays null.
    """
    x = _col(c).cast("double")
    text = _fixed_half_away(x, max_decimals)
    text = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(text)


def percent_text(c, decimals: int = 2) -> Column:
    """x * 100 with exactly `decimals` decimals, half away from zero, then '%'."""
    x = _col(c).cast("double") * 100.0
    text = F.regexp_replace(_fixed_half_away(x, decimals), ",", "")
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit("%")))


def contains_none_of(c, words: Iterable[str]) -> Column:
    """True when the text contains none of the words (case-sensitive substrings)."""
    s = _col(c)
    cond = F.lit(True)
    for word in words:
        cond = cond & ~s.contains(word)
    return cond


def matches_pattern(c, pattern: str) -> Column:
    """Unanchored, case-sensitive regular-expression search; an empty pattern matches nothing."""
    if not pattern:
        return F.lit(False)
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def keyword_match(columns: Iterable[tuple[str, T.DataType]], term: str) -> Column:
    """True when the lower-cased term occurs in the lower-cased text of a string or integer column.

    Doubles are not searched; an empty term matches every row.
    """
    if not term:
        return F.lit(True)
    needle = term.lower()
    cond = F.lit(False)
    for name, dtype in columns:
        if isinstance(dtype, (T.StringType, T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            cond = cond | F.coalesce(F.lower(F.col(name).cast("string")).contains(needle),
                                     F.lit(False))
    return cond


def list_line(name, quantity) -> Column:
    """A shopping-list line: the name as stored, one space, the quantity in digits."""
    return F.concat(_col(name), F.lit(" "), _col(quantity).cast("string"))
