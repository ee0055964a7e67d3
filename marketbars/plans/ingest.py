"""From vendor rows to the raw bar table: one current bar per symbol and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import day_key, day_of
from marketbars.operators.cleaning import cast_measures, drop_adjusted_close, drop_empty_bars, latest_version
from marketbars.operators.reshape import unpivot_quotes
from marketbars.operators.sessions import latest_sessions
from marketbars.operators.universe import in_universe
from marketbars.schema import RAW_BARS, names

RAW_COLUMNS = names(RAW_BARS)


def clean_feed(feed: DataFrame) -> DataFrame:
    """NaN as NULL, empty rows dropped, `day_key` from the bar's own calendar day."""
    return feed.transform(cast_measures).transform(drop_empty_bars).withColumn("day_key", day_key("date"))


def _latest_per_day(rows: DataFrame, order: tuple[str, ...], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (ticker, calendar day), greatest in `order`, with its day key.

    Grouped on the date value (a fixed-width key, cheap to hash and sort); the
    `yyyyMMdd` text is formatted once per bar, after the reduction.
    """
    cols = [c for c in RAW_COLUMNS if c != "day_key"]
    keyed = rows.select(*cols, *keep, *order, day_of("date").alias("_day"))
    best = latest_version(keyed, keys=("ticker", "_day"), order=order)
    return best.withColumn("day_key", F.date_format("_day", "yyyyMMdd")).select(*RAW_COLUMNS, *keep)


def load_raw_bars(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw bars from landed vendor rows, with the further vendor columns in `keep`.

    Per (ticker, day_key) the row with the greatest `fetched_at`, then the
    greatest `source_file`, wins. Tickers are kept exactly as delivered, and no
    plausibility rule is applied here (see the quality reports for those).
    """
    cleaned = feed.transform(cast_measures).transform(drop_empty_bars)
    return _latest_per_day(cleaned, ("fetched_at", "source_file"), keep)


def grid_bars(wide: DataFrame, universe: DataFrame, sessions: int | None = 1) -> DataFrame:
    """Raw bars from wide download frames for listed symbols.

    `sessions=n` keeps the `n` newest dates of the frames (a daily run);
    `None` reshapes every date (a backfill). Per (ticker, day) the greatest
    `run_id` wins; runs agree on the bars they share.
    """
    if sessions is not None:
        wide = latest_sessions(wide, sessions, day_col="date")
    long = unpivot_quotes(wide)
    listed = in_universe(long, universe)
    cleaned = listed.transform(cast_measures).transform(drop_empty_bars).transform(drop_adjusted_close)
    return _latest_per_day(cleaned, ("run_id",))
