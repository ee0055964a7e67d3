"""Runners for the quality, notification and approximate reports of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import approx, events, quality
from marketbars.plans.reports import raw_bars, refined_bars
from marketbars.sources.readers import read_events, read_feed, read_grid, read_watchlist

# Bars first delivered more than this many calendar days late are reported.
MAX_LAG_DAYS = 4
# Shortest run of missed market sessions reported as a gap: one missed session
# is routine for a thinly traded symbol, two or more in a row are worth a look.
MIN_GAP_SESSIONS = 2
# Share of all landed rows from which a ticker counts as heavy.
HEAVY_SHARE = 0.05


def run_quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_rule_counts(read_feed(spark, data_dir))


def run_duplicate_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_bar_versions(read_feed(spark, data_dir))


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(read_feed(spark, data_dir), MAX_LAG_DAYS)


def run_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landing_delay(read_feed(spark, data_dir))


def run_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bar_revisions(read_feed(spark, data_dir))


def run_universe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.universe_audit(read_feed(spark, data_dir), read_watchlist(spark, data_dir))


def run_grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.grid_completeness(read_grid(spark, data_dir))


def run_symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.symbol_coverage(raw_bars(spark, data_dir))


def run_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bar_gaps(raw_bars(spark, data_dir), MIN_GAP_SESSIONS)


def run_arrival_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = events.arrival_paths(read_events(spark, data_dir))
    return paths.select("event_id", "bucket", "object_key", "path", "status")


def run_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_dedup(read_events(spark, data_dir))


def run_event_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_error_counts(read_events(spark, data_dir))


def run_days_to_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.days_to_refresh(events.arrival_paths(read_events(spark, data_dir)))


def run_approx_daily_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_symbols(read_feed(spark, data_dir))


def run_approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_volume_quantiles(refined_bars(spark, data_dir))


def run_approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_tickers(read_feed(spark, data_dir), HEAVY_SHARE)
