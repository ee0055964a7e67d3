"""Per-symbol and per-bar performance measures over refined bars.

Aggregates are grouped by symbol (two-phase hash aggregation); the windowed
measures share the refined table's (symbol, day_key) window, whose partitions
hold at most one bar per session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import correlation, pct_change, varies
from marketbars.operators.indicators import symbol_window
from marketbars.operators.ranking import top_k
from marketbars.operators.sessions import between_days


def _first_non_null(value: str, order: str = "day_key") -> Column:
    """Value of the earliest row (by `order`) where `value` is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def _last_non_null(value: str, order: str = "day_key") -> Column:
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def close_vs_open(refined: DataFrame) -> DataFrame:
    """Percent move from open to close per bar, and whether it closed up, down or flat."""
    c, o = F.col("close_price"), F.col("open_price")
    return refined.select(
        "symbol",
        "day_key",
        pct_change(c, o).alias("intraday_pct"),
        F.when(c > o, "up").when(c < o, "down").when(c == o, "flat").alias("direction"),
    )


def up_down_days(refined: DataFrame) -> DataFrame:
    """Per symbol, bars in all and the days that closed above, below or at their open."""
    moves = close_vs_open(refined)
    return moves.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("direction") == "up").alias("up_days"),
        F.count_if(F.col("direction") == "down").alias("down_days"),
        F.count_if(F.col("direction") == "flat").alias("flat_days"),
    )


def range_stats(refined: DataFrame) -> DataFrame:
    """Per symbol, mean and widest daily range, and the mean range as % of the close."""
    rel = F.try_divide(F.col("price_range"), F.col("close_price")) * F.lit(100.0)
    return refined.groupBy("symbol").agg(
        F.avg("price_range").alias("mean_range"),
        F.max("price_range").alias("max_range"),
        F.avg(rel).alias("mean_rel_range"),
    )


def return_risk(refined: DataFrame) -> DataFrame:
    """Per symbol, count, mean and sample deviation of daily % changes, and their ratio.

    Equal changes have deviation 0 exactly; merged partial results would leave a rest.
    """
    r = F.col("pct_change_1")
    spread = F.when(varies(r), F.stddev_samp(r)).otherwise(F.lit(0.0))
    stats = refined.groupBy("symbol").agg(
        F.count(r).alias("n_returns"),
        F.avg(r).alias("mean_return"),
        F.when(F.count(r) >= 2, spread).alias("volatility"),
    )
    return stats.withColumn("return_per_risk", F.try_divide(F.col("mean_return"), F.col("volatility")))


def price_volume_correlation(refined: DataFrame) -> DataFrame:
    """Per symbol, Pearson correlation of close and volume over bars holding both.

    NULL with fewer than two pairs or a constant series.
    """
    both = F.col("close_price").isNotNull() & F.col("traded_volume").isNotNull()
    x = F.when(both, F.col("close_price"))
    y = F.when(both, F.col("traded_volume"))
    return refined.groupBy("symbol").agg(
        F.count_if(both).alias("pairs"),
        correlation(x, y).alias("correlation"),
    )


def indexed_close(refined: DataFrame) -> DataFrame:
    """Each close rebased to 100 at the symbol's first non-NULL, non-zero close."""
    usable = F.col("close_price").isNotNull() & (F.col("close_price") != 0)
    whole = symbol_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.first(F.when(usable, F.col("close_price")), ignorenulls=True).over(whole)
    base_day = F.first(F.when(usable, F.col("day_key")), ignorenulls=True).over(whole)
    index = F.when(F.col("day_key") >= base_day, F.col("close_price") / base * F.lit(100.0))
    return refined.select("symbol", "day_key", "close_price", index.alias("close_index"))


def max_drawdown(refined: DataFrame) -> DataFrame:
    """Per symbol, the largest % fall of the close from its running peak close."""
    running = symbol_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = F.col("close_price")
    peak = F.max(c).over(running)
    drawdown = F.when(c.isNotNull() & (peak > 0), (peak - c) / peak * F.lit(100.0))
    return (
        refined.select("symbol", drawdown.alias("_dd"))
        .groupBy("symbol")
        .agg(F.max("_dd").alias("max_drawdown_pct"))
    )


def rolling_volatility(refined: DataFrame, bars: int = 30) -> DataFrame:
    """Per bar, sample deviation of the last `bars` daily % changes (rows, not days)."""
    frame = symbol_window().rowsBetween(-(bars - 1), 0)
    r = F.col("pct_change_1")
    vol = F.when(F.count(r).over(frame) >= 2, F.stddev_samp(r).over(frame))
    return refined.select("symbol", "day_key", vol.alias(f"volatility_{bars}"))


def breakout_days(refined: DataFrame, bars: int = 30) -> DataFrame:
    """Bars, after each symbol's first `bars - 1`, whose close sets a new rolling
    high ('high') or low ('low'); a bar may be both."""
    position = F.row_number().over(symbol_window())
    c = F.col("close_price")
    kinds = F.array(
        F.when(c == F.col(f"max_close_{bars}"), F.lit("high")),
        F.when(c == F.col(f"min_close_{bars}"), F.lit("low")),
    )
    return (
        refined.select("symbol", "day_key", "close_price", position.alias("_pos"), kinds.alias("_kinds"))
        .where((F.col("_pos") >= bars) & c.isNotNull())
        .select("symbol", "day_key", F.explode(F.array_compact("_kinds")).alias("kind"), "close_price")
    )


def yearly_performance(refined: DataFrame) -> DataFrame:
    """Per symbol and calendar year, first and last non-NULL close and the % change."""
    yearly = refined.withColumn("year", F.substring("day_key", 1, 4).cast("int"))
    stats = yearly.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("bars"),
        _first_non_null("close_price").alias("first_close"),
        _last_non_null("close_price").alias("last_close"),
    )
    return stats.withColumn("change_pct", pct_change("last_close", "first_close"))


def range_performance(refined: DataFrame, start: int, end: int) -> DataFrame:
    """Per symbol with a bar in [start, end], first and last non-NULL close and the % change."""
    stats = between_days(refined, start, end).groupBy("symbol").agg(
        _first_non_null("close_price").alias("first_close"),
        _last_non_null("close_price").alias("last_close"),
    )
    return stats.withColumn("change_pct", pct_change("last_close", "first_close"))


def top_range_gainers(refined: DataFrame, start: int, end: int, k: int = 10) -> DataFrame:
    """The `k` symbols whose close rose most across the range, numbered 1..k."""
    perf = range_performance(refined, start, end).where(F.col("change_pct").isNotNull())
    ranked = top_k(perf, [F.desc("change_pct"), F.asc("symbol")], k, out="rank_no")
    return ranked.select("rank_no", "symbol", "first_close", "last_close", "change_pct")
