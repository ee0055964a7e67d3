"""Runners of signals and risk measures over the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import signals
from marketbars.operators.listings import listing_performance
from marketbars.operators.quality import validate_rows
from marketbars.plans.ingest import load_raw_bars
from marketbars.plans.refine import refine
from marketbars.plans.research import store_by_day, trusted_bars
from marketbars.session import Workspace
from marketbars.sources.readers import read_feed, read_watchlist


def run_listing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    sound = validate_rows(read_feed(spark, data_dir)).where("not quarantined")
    return listing_performance(read_watchlist(spark, data_dir), sound)


def run_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all forecasts, and each symbol's share of breaches."""
    ws = Workspace(spark, "risk-forecast")
    forecasts = store_by_day(signals.risk_forecast(trusted_bars(read_feed(spark, data_dir))), ws, "risk_forecasts")
    signals.breach_shares(forecasts).write.parquet(ws.path("breach_shares"))
    return forecasts


def run_volatility_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.volatility_shifts(trusted_bars(read_feed(spark, data_dir)))


def run_broken_rallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.broken_rallies(trusted_bars(read_feed(spark, data_dir)))


def run_volume_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.volume_percentile(refine(load_raw_bars(read_feed(spark, data_dir))))
