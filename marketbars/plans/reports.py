"""Runners for the analyses: each reads a data folder's `quote_feed`, builds
the raw and refined bars as one lazy plan, and returns the report DataFrame.

The default day range and parameters below are the ones the analyses are
usually asked for; every operator also takes them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import day_key, day_of
from marketbars.operators import analytics, market, performance, resample
from marketbars.operators.cleaning import drop_empty_bars
from marketbars.operators.sessions import between_days, day_in_range, latest_sessions
from marketbars.plans.ingest import load_raw_bars
from marketbars.plans.refine import refine
from marketbars.sources.readers import read_feed

# The nine-day range the standing analyses cover, as yyyyMMdd integers.
RANGE_START = 20260101
RANGE_END = 20260109
# The trading day read by the one-day report.
REPORT_DAY = "20260102"
PREVIEW_BARS = 10


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_bars(read_feed(spark, data_dir))


def refined_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine(raw_bars(spark, data_dir))


def refined_between(feed: DataFrame, start: int, end: int) -> DataFrame:
    """Refined bars of a range of days.

    Indicators only look back, so later days are left out before anything is
    deduplicated, and only symbols with a bar in the range reach the windows.
    """
    raw = load_raw_bars(feed.where(day_of("date") <= F.to_date(F.lit(str(end)), "yyyyMMdd")))
    present = drop_empty_bars(feed).where(day_in_range(start, end, day_key("date"))).select("ticker").distinct()
    return between_days(refine(raw.join(present, "ticker", "left_semi")), start, end)


def some_bars(feed: DataFrame, n: int) -> DataFrame:
    """Keys of `n` bars: found before any row is deduplicated."""
    return drop_empty_bars(feed).select("ticker", day_of("date").alias("_day")).distinct().limit(n)


def run_symbol_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.symbol_count(refined_bars(spark, data_dir), RANGE_START, RANGE_END)


def run_peak_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.peak_volume(refined_bars(spark, data_dir), RANGE_START, RANGE_END)


def run_mean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.mean_volume(refined_bars(spark, data_dir), RANGE_START, RANGE_END)


def run_top_peak_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_by_peak_volume(refined_bars(spark, data_dir), RANGE_START, RANGE_END, k=1)


def run_mean_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rank_by_mean_volume(refined_bars(spark, data_dir), RANGE_START, RANGE_END)


def run_raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir)
    rows = feed.withColumn("_day", day_of("date")).join(F.broadcast(some_bars(feed, PREVIEW_BARS)), ["ticker", "_day"], "left_semi")
    return analytics.preview(load_raw_bars(rows), n=PREVIEW_BARS)


def run_refined_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir)
    symbols = some_bars(feed, PREVIEW_BARS).select("ticker").distinct()
    return analytics.preview(refine(load_raw_bars(feed.join(F.broadcast(symbols), "ticker", "left_semi"))), n=PREVIEW_BARS)


def run_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return refined_between(read_feed(spark, data_dir), int(REPORT_DAY), int(REPORT_DAY))


def run_day_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return refined_between(read_feed(spark, data_dir), RANGE_START, RANGE_END)


def run_latest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest day is found, and all others left out, before rows are deduplicated."""
    rows = drop_empty_bars(read_feed(spark, data_dir)).withColumn("_day", day_of("date"))
    return load_raw_bars(latest_sessions(rows, n=1, day_col="_day"))


def run_close_vs_open(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.close_vs_open(refined_bars(spark, data_dir))


def run_up_down_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.up_down_days(refined_bars(spark, data_dir))


def run_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.range_stats(refined_bars(spark, data_dir))


def run_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.return_risk(refined_bars(spark, data_dir))


def run_price_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.price_volume_correlation(refined_bars(spark, data_dir))


def run_indexed_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.indexed_close(refined_bars(spark, data_dir))


def run_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.max_drawdown(refined_bars(spark, data_dir))


def run_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.rolling_volatility(refined_bars(spark, data_dir), bars=30)


def run_breakout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.breakout_days(refined_bars(spark, data_dir), bars=30)


def run_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.yearly_performance(refined_bars(spark, data_dir))


def run_range_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.range_performance(refined_bars(spark, data_dir), RANGE_START, RANGE_END)


def run_top_range_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.top_range_gainers(refined_bars(spark, data_dir), RANGE_START, RANGE_END, k=10)


def run_seasonal_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.seasonal_month(refined_bars(spark, data_dir))


def run_seasonal_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.seasonal_weekday(refined_bars(spark, data_dir))


def run_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_breadth(refined_bars(spark, data_dir))


def run_daily_market_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.daily_market_volume(refined_bars(spark, data_dir))


def run_daily_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.daily_volume_leaders(refined_bars(spark, data_dir), k=5)


def run_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.monthly_bars(refined_bars(spark, data_dir))


def run_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.weekly_bars(refined_bars(spark, data_dir))
