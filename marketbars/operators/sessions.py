"""Choosing trading days: the newest sessions, one day, a range of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions import day_key, day_key_int


def latest_sessions(df: DataFrame, n: int = 1, day_col: str = "day_key") -> DataFrame:
    """Rows whose day is among the `n` greatest distinct days present.

    The distinct days are reduced by a top-n (bounded by `n` rows), which is then
    broadcast into a semi join; the bars themselves are never shuffled.
    """
    days = df.select(day_col).where(F.col(day_col).isNotNull()).distinct().orderBy(F.desc(day_col)).limit(n)
    return df.join(F.broadcast(days), on=day_col, how="left_semi").select(*df.columns)


def for_day(df: DataFrame, day: str, day_col: str = "day_key") -> DataFrame:
    """One trading day's rows; `day` is `yyyyMMdd` text passed in, never the clock."""
    return df.where(F.col(day_col) == F.lit(day))


def day_in_range(start: int, end: int, day_col: str = "day_key") -> Column:
    return day_key_int(day_col).between(F.lit(start), F.lit(end))


def between_days(df: DataFrame, start: int, end: int, day_col: str = "day_key") -> DataFrame:
    """Rows whose day key, read as an integer, lies in [start, end].

    On a table partitioned by day key the predicate reaches the scan as a
    partition filter, so only the range's directories are listed and read.
    """
    return df.where(day_in_range(start, end, day_col))


def with_day_key(df: DataFrame, ts: str = "date", out: str = "day_key") -> DataFrame:
    """Add `yyyyMMdd` text of the row's own calendar day (not the run date)."""
    return df.withColumn(out, day_key(ts))
