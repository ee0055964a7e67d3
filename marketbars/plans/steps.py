"""Runners for the individual steps of the loading and refining jobs.

Each takes (spark, data_dir), runs one step over the whole tables, and returns
its output, so a step can be inspected or timed on its own: the scan, the
cleaning steps, the key and indicator columns, the sinks and the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.cleaning import cast_measures, drop_adjusted_close, drop_empty_bars
from marketbars.operators.indicators import standardize, with_price_range
from marketbars.operators.sessions import with_day_key
from marketbars.plans.ingest import RAW_COLUMNS, grid_bars
from marketbars.plans.reports import raw_bars, refined_bars
from marketbars.schema import RAW_BARS, REFINED_BARS, names
from marketbars.session import Workspace
from marketbars.sources.catalog import read_table, recover_partitions, register_raw, register_refined
from marketbars.sources.readers import read_feed, read_grid, read_watchlist
from marketbars.sources.sinks import write_raw, write_refined

# Layout the step runners write the refined table in (one directory per day).
STEP_REFINED_LAYOUT = ("day_key",)


def run_quote_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir)


def run_drop_empty_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_empty_bars(read_feed(spark, data_dir))


def run_cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_measures(read_feed(spark, data_dir))


def run_drop_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_adjusted_close(drop_empty_bars(read_feed(spark, data_dir)))


def run_day_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_day_key(read_feed(spark, data_dir), ts="date", out="day_key")


def run_rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(raw_bars(spark, data_dir))


def run_day_order_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_day_key(standardize(raw_bars(spark, data_dir)), ts="bar_ts", out="order_key")


def run_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_price_range(standardize(raw_bars(spark, data_dir)))


def _indicator(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return refined_bars(spark, data_dir).select("symbol", "day_key", "close_price", column)


def run_pct_change_1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicator(spark, data_dir, "pct_change_1")


def run_pct_change_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicator(spark, data_dir, "pct_change_30")


def run_pct_change_60(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicator(spark, data_dir, "pct_change_60")


def run_max_close_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicator(spark, data_dir, "max_close_30")


def run_min_close_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return _indicator(spark, data_dir, "min_close_30")


def run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest session of the wide downloads as raw bars for listed symbols, unwritten."""
    return grid_bars(read_grid(spark, data_dir), read_watchlist(spark, data_dir), sessions=1)


def run_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    return refined_bars(spark, data_dir)


def run_raw_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw bars by day and read the files back by path."""
    path = Workspace(spark, "raw-sink").path("raw_bars")
    write_raw(raw_bars(spark, data_dir), path)
    return spark.read.schema(RAW_BARS).parquet(path).select(*RAW_COLUMNS)


def run_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the raw table (if absent), write it, expose its partitions, read by name."""
    ws = Workspace(spark, "raw-table")
    name, path = ws.table("raw_bars"), ws.path("raw_bars")
    register_raw(spark, name, path)
    write_raw(raw_bars(spark, data_dir), path)
    recover_partitions(spark, name)
    return read_table(spark, name)


def run_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored raw table read through the catalog by database and name."""
    ws = Workspace(spark, "catalog-scan")
    database = f"bars_{ws.tag}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{ws.path(database)}'")
    register_raw(spark, f"{database}.raw_bars", ws.path("raw_bars"))
    write_raw(raw_bars(spark, data_dir), ws.path("raw_bars"))
    recover_partitions(spark, f"{database}.raw_bars")
    return read_table(spark, "raw_bars", database=database)


def run_partition_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files written under a declared table stay invisible until partitions are recovered."""
    ws = Workspace(spark, "partition-recovery")
    name, path = ws.table("raw_bars"), ws.path("raw_bars")
    register_raw(spark, name, path)
    write_raw(raw_bars(spark, data_dir), path)
    recover_partitions(spark, name)
    return read_table(spark, name)


def run_refined_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    path = Workspace(spark, "refined-sink").path("refined_bars")
    write_refined(refined_bars(spark, data_dir), path, partition_by=STEP_REFINED_LAYOUT)
    return spark.read.schema(REFINED_BARS).parquet(path).select(*names(REFINED_BARS))


def run_refined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "refined-table")
    name, path = ws.table("refined_bars"), ws.path("refined_bars")
    register_refined(spark, name, path, partition_by=STEP_REFINED_LAYOUT)
    write_refined(refined_bars(spark, data_dir), path, partition_by=STEP_REFINED_LAYOUT)
    recover_partitions(spark, name)
    return read_table(spark, name).select(*names(REFINED_BARS))
