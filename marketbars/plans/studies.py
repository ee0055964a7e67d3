"""Runners that look across the history: adjusted, continued, corrected and compared bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketbars.functions import day_of
from marketbars.operators.adjusted import adjust_prices
from marketbars.operators.breakouts import breakout_trades, trades_by_year
from marketbars.operators.known import refined_as_known
from marketbars.operators.peers import closest_peers
from marketbars.operators.renames import continuations, continuous_bars, series_of
from marketbars.plans.ingest import load_raw_bars
from marketbars.plans.refine import refine
from marketbars.plans.research import store_by_day, trusted_bars
from marketbars.plans.storage import store_raw_bars, store_refined_bars
from marketbars.plans.withdraw import withdraw_deliveries
from marketbars.schema import REFINED_BARS, names
from marketbars.session import Workspace
from marketbars.sources.catalog import read_table
from marketbars.sources.readers import read_feed
from marketbars.sources.sinks import stored

# The day whose deliveries are taken back.
WITHDRAWN_DAY = dt.date(2026, 1, 5)


def run_adjusted_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store refined bars whose prices are adjusted for dividends and splits, so that changes are real returns."""
    raw = adjust_prices(load_raw_bars(read_feed(spark, data_dir), keep=("adj_close",)))
    return store_by_day(refine(raw, keep=("adjust_factor",)), Workspace(spark, "adjusted-refined"), "adjusted_bars")


def run_continuous_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store refined bars in which a renamed symbol keeps its history, and the renames found, for review."""
    ws = Workspace(spark, "continuous-refined")
    bars = stored(trusted_bars(read_feed(spark, data_dir)), ws, "trusted_bars")
    links = stored(continuations(bars), ws, "continuations")
    return store_by_day(continuous_bars(bars, series_of(links, ws)), ws, "continuous_bars")


def run_closest_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    return closest_peers(trusted_bars(read_feed(spark, data_dir)), Workspace(spark, "closest-peer"))


def run_breakout_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades at new highs, decided on what was known then; also stores a summary for each year."""
    ws, feed = Workspace(spark, "breakout-study"), read_feed(spark, data_dir)
    bars = stored(trusted_bars(feed), ws, "trusted_bars")
    trades = stored(breakout_trades(refined_as_known(feed), bars), ws, "trades")
    trades_by_year(trades).write.parquet(ws.path("trades_by_year"))
    return trades


def run_withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw and refined tables, take one day's deliveries back, and read the refined table."""
    ws, feed = Workspace(spark, "withdraw-delivery"), read_feed(spark, data_dir)
    # Dealt out by day, the rows need not move again between finding each bar's version and writing it.
    raw_name = store_raw_bars(spark, load_raw_bars(feed.repartition(day_of("date"))), ws, gather=False)
    refined_name = store_refined_bars(spark, refine(read_table(spark, raw_name)), ws)
    withdraw_deliveries(spark, feed, [WITHDRAWN_DAY], ws)
    return read_table(spark, refined_name).select(*names(REFINED_BARS))
