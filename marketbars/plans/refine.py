"""From raw bars to the refined table, in full or from a day onward."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.indicators import CHANGE_LAGS, EXTREME_FRAME, add_indicators, standardize

# Earlier bars a recompute needs: the longest lag (the 30-bar frame needs fewer).
LOOKBACK_BARS = max(max(CHANGE_LAGS), EXTREME_FRAME - 1)
# Calendar days read back first when recomputing from a day: 60 weekday
# sessions span about 84 calendar days, plus holidays and short gaps.
LOOKBACK_CALENDAR_DAYS = 120


def refine(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Refined bars over the whole raw history, with the further raw columns in `keep`.

    Requires one raw bar per (ticker, day_key), which the raw loaders guarantee.
    One shuffle by symbol; after deduplication a symbol holds at most one bar per
    session, so every window partition is bounded by the calendar, not the data.
    """
    return add_indicators(standardize(raw), keep)


def _shift_day(day: str, days: int) -> str:
    return (dt.datetime.strptime(day, "%Y%m%d").date() + dt.timedelta(days=days)).strftime("%Y%m%d")


def refine_since(
    raw: DataFrame, day: str, lookback_days: int = LOOKBACK_CALENDAR_DAYS, until: str | None = None
) -> DataFrame:
    """Refined rows with day_key >= `day` (and <= `until`, if given), equal to those
    of a full recompute. Indicators only look back, so later bars are never read.

    The windows look back up to LOOKBACK_BARS rows, whatever their dates. The
    earlier bars come from two reads, both narrowed to (ticker, day_key, close):
    a calendar window of `lookback_days` before `day` (a partition-pruned read
    that covers almost every symbol), and, only for symbols with fewer than
    LOOKBACK_BARS bars in it, all of their older history. Nothing is capped: a
    thin symbol simply gets its whole past.
    """
    if len(day) != 8 or not day.isdigit():
        raise ValueError(f"day must be yyyyMMdd, not {day!r}")
    cutoff = _shift_day(day, -lookback_days)
    new = raw.where(F.col("day_key") >= day)
    if until is not None:
        new = new.where(F.col("day_key") <= until)
    symbols = new.select("ticker").distinct()

    def narrow(df: DataFrame) -> DataFrame:
        # Earlier bars only feed the windows through their close.
        return df.select(
            *[
                F.col(c) if c in ("ticker", "day_key", "close") else F.lit(None).cast(raw.schema[c].dataType).alias(c)
                for c in raw.columns
            ]
        )

    recent = narrow(raw.where((F.col("day_key") >= cutoff) & (F.col("day_key") < day))).join(
        symbols, "ticker", "left_semi"
    )
    covered = recent.groupBy("ticker").count().where(F.col("count") >= LOOKBACK_BARS).select("ticker")
    thin = symbols.join(covered, "ticker", "left_anti")
    older = narrow(raw.where(F.col("day_key") < cutoff)).join(thin, "ticker", "left_semi")
    history = new.unionByName(recent).unionByName(older)
    return refine(history).where(F.col("day_key") >= day)


def affected_until(raw: DataFrame, touched: DataFrame) -> str | None:
    """Last day whose refined rows can change when the (ticker, day_key) bars in
    `touched` are inserted, revised or removed: each such bar moves the next LOOKBACK_BARS
    bars of its symbol, or as many as there are. None means "through the newest day".

    Reads only the touched symbols' bars after their last touched day.
    """
    newest = raw.agg(F.max("day_key")).first()[0]
    last_touched = touched.agg(F.max("day_key")).first()[0]
    if newest is None or last_touched is None or last_touched >= newest:
        return None
    last = touched.groupBy("ticker").agg(F.max("day_key").alias("_last"))
    later = (
        raw.select("ticker", "day_key")
        .join(last, "ticker")
        .where(F.col("day_key") > F.col("_last"))
        .withColumn("_n", F.row_number().over(Window.partitionBy("ticker").orderBy("day_key")))
        .where(F.col("_n") <= LOOKBACK_BARS)
        .groupBy("ticker")
        .agg(F.max("day_key").alias("_until"))
    )
    until = last.join(later, "ticker", "left").agg(F.max(F.coalesce("_until", "_last"))).first()[0]
    return None if until is None or until >= newest else until
