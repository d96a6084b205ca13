"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ID token is an optional sign followed by ASCII digits, nothing else.
# `\z` anchors at the very end of the text: `$` would also match before a
# final line terminator and let "12\r" through.
ID_PATTERN = r"^[+-]?[0-9]+\z"

DEFAULT_PREFIXES = ("1", "5")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(token: str | Column) -> Column:
    """BIGINT value of an ID token, NULL unless it is ASCII ``[+-]?[0-9]+`` within range.

    ``try_cast`` alone would accept surrounding blanks, so the pattern guards it.
    """
    t = col(token)
    return F.when(t.rlike(ID_PATTERN), t.try_cast("bigint"))


def id_list_text(ids: str | Column) -> Column:
    """Decimal text of an ID array, joined by commas ('' for an empty array)."""
    return F.array_join(F.transform(col(ids), lambda x: x.cast("string")), ",")


def pair_key(a: str | Column = "user_a", b: str | Column = "user_b") -> Column:
    """The 'a,b' key text of a pair."""
    return F.concat_ws(",", col(a).cast("string"), col(b).cast("string"))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """True when ``text`` starts with one of ``prefixes``."""
    prefixes = list(prefixes)
    if not prefixes:
        return F.lit(False)
    cond = text.startswith(prefixes[0])
    for p in prefixes[1:]:
        cond = cond | text.startswith(p)
    return cond


def id_starts_with_any(ids: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the decimal text of the BIGINT ``ids`` starts with a prefix."""
    return starts_with_any(col(ids).cast("string"), prefixes)


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to the UTC hour, independent of the session time zone."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    us = F.unix_micros(col(ts))
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down (also for negative spans)."""
    d = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return ((d - F.pmod(d, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def normalised_action(action: str | Column) -> Column:
    """Action text with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(col(action), r"^\s+|\s+\z", ""))


def two_decimals_half_up(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as text with two decimals, rounded half up exactly.

    Works on the integers, so a quotient such as 201/200 rounds to 1.01 instead of
    following the binary double below it. Both inputs must be non-negative.
    """
    n = col(numerator).cast("decimal(38,0)")
    d = col(denominator).cast("decimal(38,0)")
    x = n * 200 + d
    y = d * 2
    # Floor division on exact multiples only, so no rounding step can creep in.
    cents = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    frac = F.pmod(cents, F.lit(100)).cast("int")
    whole = ((cents - frac) / 100).cast("decimal(38,0)")
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 2, "0"))


def double_text(x: str | Column) -> Column:
    """Shortest decimal text that reads back as the same double ('NaN' for NULL).

    Spark prints doubles the way the JVM does: 0.9, 1.2857142857142858, 5.0E-4.
    """
    return F.coalesce(col(x).cast("string"), F.lit("NaN"))
