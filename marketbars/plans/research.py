"""Runners that combine sources or repair them before the bars are refined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import analytics
from marketbars.operators.cleaning import latest_version
from marketbars.operators.events import arrival_paths, reconcile_landings
from marketbars.operators.known import refined_as_known
from marketbars.operators.quality import quality_monitor, validate_rows
from marketbars.operators.trusted import list_index, market_beta, repair_scale
from marketbars.operators.universe import in_universe
from marketbars.plans.ingest import grid_bars, load_raw_bars
from marketbars.plans.refine import refine
from marketbars.plans.reports import RANGE_END, RANGE_START
from marketbars.plans.storage import store_quarantine
from marketbars.session import Workspace
from marketbars.sources.catalog import read_table, recover_partitions, register_table
from marketbars.sources.readers import read_events, read_feed, read_grid, read_watchlist
from marketbars.sources.sinks import write_partitioned


def store_by_day(df: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Write a table by day, replacing the days written, and read it back by name."""
    spark, table = df.sparkSession, ws.table(name)
    register_table(spark, table, ws.path(name), df.schema, ("day_key",))
    write_partitioned(df, ws.path(name), ("day_key",))
    recover_partitions(spark, table)
    return read_table(spark, table).select(*df.columns)


def trusted_bars(feed: DataFrame) -> DataFrame:
    """Refined bars from sound vendor rows only, with off-scale prices repaired."""
    sound = validate_rows(feed).where("not quarantined").drop("reasons", "quarantined")
    return refine(repair_scale(load_raw_bars(sound)), keep=("scale_repaired",))


def run_trusted_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad vendor rows, and store refined bars made from the others."""
    ws, feed = Workspace(spark, "trusted-refined"), read_feed(spark, data_dir)
    store_quarantine(spark, validate_rows(feed), ws)
    return store_by_day(trusted_bars(feed), ws, "trusted_bars")


def run_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_beta(trusted_bars(read_feed(spark, data_dir)))


def run_watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_index(trusted_bars(read_feed(spark, data_dir)), read_watchlist(spark, data_dir))


def run_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_monitor(read_feed(spark, data_dir))


def run_landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_landings(read_feed(spark, data_dir), arrival_paths(read_events(spark, data_dir)))


def run_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build raw and refined tables from downloads and landed files, and write the analyses.

    Where both have a bar, the landed one stands as a whole.
    """
    ws, listed = Workspace(spark, "market-history"), read_watchlist(spark, data_dir)
    landed = in_universe(load_raw_bars(read_feed(spark, data_dir)), listed).withColumn("source", F.lit("feed"))
    downloads = grid_bars(read_grid(spark, data_dir), listed, sessions=None).withColumn("source", F.lit("download"))
    # 'feed' is the greater name, so it wins as the later version.
    raw = latest_version(landed.unionByName(downloads), ("ticker", "day_key"), ("source",))
    refined = store_by_day(refine(store_by_day(raw, ws, "raw_bars"), keep=("source",)), ws, "refined_bars")
    analyses = {
        "symbol_count": analytics.symbol_count(refined, RANGE_START, RANGE_END),
        "top_peak_volume": analytics.top_by_peak_volume(refined, RANGE_START, RANGE_END, k=1),
        "mean_volume_ranking": analytics.rank_by_mean_volume(refined, RANGE_START, RANGE_END),
    }
    for name, result in analyses.items():
        result.write.mode("overwrite").parquet(ws.path(name))
    return refined


def run_refined_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return refined_as_known(read_feed(spark, data_dir), max_lag_days=4)
