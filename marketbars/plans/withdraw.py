"""Taking back faulty vendor deliveries from the stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import day_of
from marketbars.plans.ingest import load_raw_bars
from marketbars.plans.refine import affected_until, refine_since
from marketbars.session import Workspace
from marketbars.sources.catalog import read_table, recover_partitions
from marketbars.sources.sinks import stored, write_partitioned


def _changed(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """Keys of the rows that only one of two tables holds."""
    columns = before.columns
    both = before.withColumn("_side", F.lit(0)).union(after.select(*columns).withColumn("_side", F.lit(1)))
    one_side = both.groupBy(*columns).agg(F.min("_side").alias("_least"), F.max("_side").alias("_most")).where("_least = _most")
    return one_side.select(*keys).distinct()


def _replace_days(ws: Workspace, name: str, rows: DataFrame, days: Sequence[str]) -> None:
    """Make `rows` the whole content of these days of a stored table; other days keep their files."""
    spark, table = ws.spark, ws.table(name)
    rows = rows.where(F.col("day_key").isin(*days))
    left = {row["day_key"] for row in rows.select("day_key").distinct().collect()}
    write_partitioned(rows, ws.path(name), ("day_key",))
    columns = ", ".join("NULL" for c in read_table(spark, table).columns if c != "day_key")
    for day in sorted(set(days) - left):  # inserting no rows clears a day
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (day_key = '{day}') SELECT {columns} WHERE false")
    recover_partitions(spark, table)


def withdraw_deliveries(spark: SparkSession, feed: DataFrame, fetched_on: Sequence[dt.date], ws: Workspace) -> None:
    """Bring the raw and refined tables of `ws` to what they would hold without the rows fetched on these days.

    Name every delivery withdrawn so far: `feed` still has the rows of earlier ones. Only
    trading days that the withdrawn rows have are read from the feed, and only days whose
    bars change are written. Lists on the driver have one entry for each trading day.
    """
    withdrawn = F.coalesce(day_of("fetched_at").isin(*fetched_on), F.lit(False))
    dates = [row["day"] for row in feed.where(withdrawn).select(day_of("date").alias("day")).distinct().collect()]
    if not dates:
        return
    staged, days = Workspace(spark, "withdrawal"), [f"{x:%Y%m%d}" for x in dates]
    raw = read_table(spark, ws.table("raw_bars"))
    bars = stored(load_raw_bars(feed.where(~withdrawn & day_of("date").isin(*dates))), staged, "raw_bars")
    changed = stored(_changed(raw.where(F.col("day_key").isin(*days)), bars, "ticker", "day_key"), staged, "changed_bars")
    changed_days = sorted(row["day_key"] for row in changed.select("day_key").distinct().collect())
    if not changed_days:
        return
    _replace_days(ws, "raw_bars", bars, changed_days)

    raw, since = read_table(spark, ws.table("raw_bars")), changed_days[0]
    until = affected_until(raw, changed)
    refined = stored(refine_since(raw, since, until=until), staged, "refined_bars")
    before = read_table(spark, ws.table("refined_bars")).where(F.col("day_key") >= since)
    if until is not None:
        before = before.where(F.col("day_key") <= until)
    _replace_days(ws, "refined_bars", refined, [row["day_key"] for row in _changed(before, refined, "day_key").collect()])
