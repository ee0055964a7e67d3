"""Scalar column expressions for bars: missing values, day keys, percent changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a double is NULL or NaN; vendors use both for an empty cell."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def all_missing(cols) -> Column:
    return reduce(lambda a, b: a & b, [is_missing(c) for c in cols])


def any_missing(cols) -> Column:
    return reduce(lambda a, b: a | b, [is_missing(c) for c in cols])


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so max/avg skip it instead of returning NaN."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def day_of(ts: str | Column) -> Column:
    """Calendar day of a zone-less timestamp; the time of day is ignored."""
    return F.to_date(_col(ts))


def day_key(ts: str | Column) -> Column:
    """`yyyyMMdd` text of the bar's own calendar day (never the run date)."""
    return F.date_format(day_of(ts), "yyyyMMdd")


def day_key_int(key: str | Column = "day_key") -> Column:
    """Day key read as an integer, the form day-range filters compare."""
    return _col(key).cast("int")


def weekday_number(day: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(_col(day)) + 1


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100; NULL when previous is 0 or either is NULL.

    The operations keep this order so the doubles match other engines bit for bit.
    """
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def varies(c: str | Column) -> Column:
    """Aggregate: whether a column has different values.

    Its extremes tell; a variance merged from partial results is not exactly zero.
    """
    return F.min(c) < F.max(c)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation of pairs, NULL if either column never varies."""
    return F.when(varies(x) & varies(y), F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y)))
