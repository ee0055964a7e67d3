"""Runners that build, rewrite and read back the stored tables.

Each run writes under a fresh folder of the session's checkpoint root and
registers its tables with a run-specific name suffix, then returns what a
reader of the table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.ledger import arrival_ledger
from marketbars.operators.quality import validate_rows
from marketbars.operators.reshape import unpivot_quotes
from marketbars.operators.universe import in_universe
from marketbars.plans.ingest import grid_bars, load_raw_bars
from marketbars.plans.refine import refine, refine_since
from marketbars.schema import names, REFINED_BARS
from marketbars.session import Workspace
from marketbars.sources.catalog import (
    read_table,
    recover_partitions,
    register_ledger,
    register_raw,
    register_refined,
    register_table,
)
from marketbars.sources.readers import read_feed, read_grid, read_watchlist
from marketbars.sources.sinks import write_partitioned, write_raw, write_refined

# The day from which the incremental refresh recomputes, as yyyyMMdd.
REFRESH_FROM = "20260101"
# Job name and run id recorded by the ledger runner.
LEDGER_JOB = "refine_bars"
LEDGER_RUN = "manual-0001"


def store_raw_bars(spark: SparkSession, raw: DataFrame, ws: Workspace, mode: str = "replace", gather: bool = True) -> str:
    """Write raw bars, declare the table if absent, and expose new day partitions."""
    name, path = ws.table("raw_bars"), ws.path("raw_bars")
    register_raw(spark, name, path)
    write_raw(raw, path, mode=mode, gather=gather)
    recover_partitions(spark, name)
    return name


def store_refined_bars(spark: SparkSession, refined: DataFrame, ws: Workspace, partition_by=("day_key",)) -> str:
    """Write refined bars, declare the table if absent, and expose its partitions.

    Every day written is replaced as a whole. With ("day_key", "symbol") a symbol has a
    folder of its own within the day, so its number of files grows with the bars.
    """
    name, path = ws.table("refined_bars"), ws.path("refined_bars")
    register_refined(spark, name, path, partition_by=partition_by, if_not_exists=True)
    if tuple(partition_by) == ("day_key",):
        write_refined(_refined_columns(refined), path)
        recover_partitions(spark, name)
        return name
    # Replacing only the folders written would keep symbols that are gone from a day. An
    # insert that names the day clears it first; the days are bounded by the calendar.
    staged = Workspace(spark, "refined-by-day")
    by_day = store_refined_bars(spark, refined, staged)
    columns = [c for c in names(REFINED_BARS) if c not in partition_by] + ["symbol"]
    for row in read_table(spark, by_day).select("day_key").distinct().collect():
        day = row["day_key"]
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (day_key = '{day}', symbol) "
            f"SELECT {', '.join(columns)} FROM {by_day} WHERE day_key = '{day}'"
        )
    return name


def _refined_columns(df: DataFrame) -> DataFrame:
    return df.select(*names(REFINED_BARS))


def run_load_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "load-raw-bars")
    name = store_raw_bars(spark, load_raw_bars(read_feed(spark, data_dir)), ws)
    return read_table(spark, name)


# Partition columns of the refined table by the name of its layout.
LAYOUTS = {"day": ("day_key",), "day_symbol": ("day_key", "symbol")}


def run_refined_layout(spark: SparkSession, data_dir: str, layout: str = "day") -> DataFrame:
    """Build the refined table from all raw bars, store it in the chosen layout, and read it back."""
    ws = Workspace(spark, "refined-layout")
    raw_name = store_raw_bars(spark, load_raw_bars(read_feed(spark, data_dir)), ws)
    refined_name = store_refined_bars(spark, refine(read_table(spark, raw_name)), ws, LAYOUTS[layout])
    return _refined_columns(read_table(spark, refined_name))


def run_refine_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the whole refined table, recompute it from a day on, and read those days back."""
    ws = Workspace(spark, "refine-incremental")
    raw = read_table(spark, store_raw_bars(spark, load_raw_bars(read_feed(spark, data_dir)), ws))
    store_refined_bars(spark, refine(raw), ws)
    refined_name = store_refined_bars(spark, refine_since(raw, REFRESH_FROM), ws)
    return _refined_columns(read_table(spark, refined_name).where(F.col("day_key") >= REFRESH_FROM))


def run_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "daily-ingest")
    bars = grid_bars(read_grid(spark, data_dir), read_watchlist(spark, data_dir), sessions=1)
    return read_table(spark, store_raw_bars(spark, bars, ws))


def run_backfill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "backfill-ingest")
    bars = grid_bars(read_grid(spark, data_dir), read_watchlist(spark, data_dir), sessions=None)
    return read_table(spark, store_raw_bars(spark, bars, ws))


def compact_table(spark: SparkSession, source: str, view: str) -> str:
    """Rewrite a refined table with few files per day, then point the reader view at it.

    Each compaction has a folder and table of its own, so readers keep the files that
    they are using, and the view moves only when the new ones are complete.
    """
    name = store_refined_bars(spark, read_table(spark, source), Workspace(spark, "compaction"))
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {name}")
    return name


def record_ledger(spark: SparkSession, ledger: DataFrame, ws: Workspace) -> str:
    """Write ledger rows partitioned by run id; re-recording a run replaces its rows."""
    name, path = ws.table("arrival_ledger"), ws.path("arrival_ledger")
    register_ledger(spark, name, path)
    write_partitioned(ledger, path, ("run_id",), gather=False)
    recover_partitions(spark, name)
    return name


def run_arrival_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "arrival-ledger")
    name = record_ledger(spark, arrival_ledger(read_feed(spark, data_dir), LEDGER_JOB, LEDGER_RUN), ws)
    return read_table(spark, name).where(F.col("run_id") == LEDGER_RUN).select("job", "run_id", "path", "receipt")


def store_quarantine(spark: SparkSession, checked: DataFrame, ws: Workspace) -> str:
    """Write the quarantined rows of `checked`, with their reasons, to a table of their own."""
    name, path = ws.table("quarantine"), ws.path("quarantine")
    rows = checked.where("quarantined").withColumn("day_key", F.date_format(F.to_date("date"), "yyyyMMdd"))
    register_table(spark, name, path, rows.schema, ("day_key",))
    write_partitioned(rows, path, ("day_key",))
    recover_partitions(spark, name)
    return name


def run_quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed row; quarantined rows go to their own table, clean
    rows on to the raw table. Returns every row with its reasons."""
    ws = Workspace(spark, "quarantine")
    # Each consumer rescans the feed: a projection over the scan is cheaper than
    # materialising a copy of the whole feed.
    checked = validate_rows(read_feed(spark, data_dir))
    store_quarantine(spark, checked, ws)
    clean = checked.where(~F.col("quarantined")).drop("reasons", "quarantined")
    store_raw_bars(spark, load_raw_bars(clean), ws)
    return checked


def run_unpivot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    long = unpivot_quotes(read_grid(spark, data_dir))
    return long.select("run_id", "date", "ticker", "open", "high", "low", "close", "adj_close", "volume")


def run_universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_universe(read_feed(spark, data_dir), read_watchlist(spark, data_dir))
