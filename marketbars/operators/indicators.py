"""Per-symbol indicators of the refined table.

Every window shares one specification (partition by symbol, order by day key), so
the plan holds a single exchange, sort and window operator. "k bars back" counts
rows, not calendar days; a bar with a NULL close keeps its place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import pct_change

# Vendor column names of the raw table and the refined names they take.
RENAMES = {
    "date": "bar_ts",
    "ticker": "symbol",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "traded_volume",
}

# Lookbacks of the refined table: percent changes over 1, 30 and 60 bars and a
# 30-bar frame for the highest and lowest close.
CHANGE_LAGS = (1, 30, 60)
EXTREME_FRAME = 30


def standardize(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename vendor columns; a missing source column is an error, not a no-op."""
    mapping = mapping or RENAMES
    absent = [c for c in mapping if c not in df.columns]
    if absent:
        raise ValueError(f"columns not found for renaming: {absent}")
    return df.withColumnsRenamed(mapping)


def symbol_window(symbol: str = "symbol", order: str = "day_key") -> Window:
    return Window.partitionBy(symbol).orderBy(order)


def price_range() -> Column:
    """High minus low, negative when low exceeds high; NULL if either is NULL."""
    return F.col("high_price") - F.col("low_price")


def close_change(bars: int, close: str = "close_price", symbol: str = "symbol", order: str = "day_key") -> Column:
    """Percent change of the close against the close `bars` rows back."""
    c = F.col(close)
    return pct_change(c, F.lag(c, bars).over(symbol_window(symbol, order)))


def rolling_max_close(bars: int = EXTREME_FRAME, close: str = "close_price", symbol: str = "symbol", order: str = "day_key") -> Column:
    """Highest non-NULL close over this bar and the `bars - 1` before it."""
    return F.max(close).over(symbol_window(symbol, order).rowsBetween(-(bars - 1), 0))


def rolling_min_close(bars: int = EXTREME_FRAME, close: str = "close_price", symbol: str = "symbol", order: str = "day_key") -> Column:
    return F.min(close).over(symbol_window(symbol, order).rowsBetween(-(bars - 1), 0))


def with_price_range(df: DataFrame) -> DataFrame:
    return df.withColumn("price_range", price_range())


def with_pct_change(df: DataFrame, bars: int = 1) -> DataFrame:
    return df.withColumn(f"pct_change_{bars}", close_change(bars))


def with_rolling_max(df: DataFrame, bars: int = EXTREME_FRAME) -> DataFrame:
    return df.withColumn(f"max_close_{bars}", rolling_max_close(bars))


def with_rolling_min(df: DataFrame, bars: int = EXTREME_FRAME) -> DataFrame:
    return df.withColumn(f"min_close_{bars}", rolling_min_close(bars))


def add_indicators(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 14 refined columns from renamed bars, in the refined table's order, then `keep`."""
    return bars.select(
        "bar_ts",
        "close_price",
        "open_price",
        "high_price",
        "low_price",
        "traded_volume",
        price_range().alias("price_range"),
        *[close_change(k).alias(f"pct_change_{k}") for k in CHANGE_LAGS],
        rolling_max_close().alias(f"max_close_{EXTREME_FRAME}"),
        rolling_min_close().alias(f"min_close_{EXTREME_FRAME}"),
        "day_key",
        "symbol",
        *keep,
    )
