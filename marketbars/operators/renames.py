"""Symbols that go on under another name, and indicators that run through the change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.indicators import add_indicators
from marketbars.schema import REFINED_BARS, names
from marketbars.session import Workspace
from marketbars.sources.sinks import stored

# Width of a price bucket, as a natural logarithm.
PRICE_STEP = 0.25


def continuations(bars: DataFrame, most_days: int = 10, most_gap: float = 0.1) -> DataFrame:
    """Pairs (symbol, next_symbol, gap) in which the second symbol takes up where the first ends.

    The second one's first bar comes 1 to `most_days` market days after the first one's
    last, and its first close differs from the last one by `most_gap` of it at most. Each
    must be the other's closest in price; ties go to the smaller symbol. Prices that
    aren't above 0 match nothing. Only symbols that start on a suitable day in a
    neighbouring price bucket are compared.
    """
    # One row for each market day, so a single task numbers them.
    days = bars.select("day_key").distinct().select("day_key", F.row_number().over(Window.orderBy("day_key")).alias("day"))
    close = F.when(F.col("close_price").isNotNull(), F.struct("day_key", "close_price"))
    spans = bars.groupBy("symbol").agg(
        F.min("day_key").alias("first_day"),
        F.max("day_key").alias("last_day"),
        F.min(close)["close_price"].alias("first_close"),
        F.max(close)["close_price"].alias("last_close"),
    )
    bucket = lambda price: F.floor(F.log(price) / PRICE_STEP)
    # A little wider than the gap allows: the exact test follows.
    lowest, highest = F.col("last_close") * (1 - most_gap) * 0.999, F.col("last_close") * (1 + most_gap) * 1.001
    ended = (
        spans.where("last_close > 0")
        .join(days.withColumnRenamed("day_key", "last_day"), "last_day")
        .select("symbol", "last_close", F.explode(F.sequence(F.col("day") + 1, F.col("day") + most_days)).alias("day"))
        .withColumn("bucket", F.explode(F.sequence(bucket(lowest), bucket(highest))))
    )
    started = (
        spans.where("first_close > 0")
        .join(days.withColumnRenamed("day_key", "first_day"), "first_day")
        .select(F.col("symbol").alias("next_symbol"), "first_close", "day", bucket(F.col("first_close")).alias("bucket"))
    )
    gap = F.abs(F.col("first_close") - F.col("last_close")) / F.col("last_close")
    pairs = ended.join(started, ["day", "bucket"]).select("symbol", "next_symbol", gap.alias("gap")).where(F.col("gap") <= most_gap)
    best = lambda of, other: F.min(F.struct("gap", other)).over(Window.partitionBy(of))[other]
    return (
        pairs.withColumns({"_next": best("symbol", "next_symbol"), "_before": best("next_symbol", "symbol")})
        .where("_next = next_symbol and _before = symbol")
        .drop("_next", "_before")
    )


def series_of(links: DataFrame, ws: Workspace) -> DataFrame:
    """(symbol, series_symbol): the last symbol of the chain that a symbol's continuation begins.

    Every step doubles how far ahead a symbol looks, so a chain of n names takes log2(n) steps.
    """
    found, step, moved = links.select("symbol", F.col("next_symbol").alias("series_symbol")), 0, True
    while moved:
        ahead = found.select(F.col("symbol").alias("series_symbol"), F.col("series_symbol").alias("_further"))
        found = found.join(ahead, "series_symbol", "left").select(
            "symbol", F.coalesce("_further", "series_symbol").alias("series_symbol"), F.col("_further").isNotNull().alias("_moved")
        )
        found, step = stored(found, ws, f"series-{step}"), step + 1
        moved = not found.where("_moved").isEmpty()
        found = found.drop("_moved")
    return found


def continuous_bars(bars: DataFrame, series: DataFrame) -> DataFrame:
    """Refined bars whose indicators look back through all names of a series.

    `symbol` stays the name of the time; `series_symbol` is the last one.
    """
    last_name = F.coalesce("series_symbol", "symbol")
    named = bars.join(series, "symbol", "left").withColumns({"_name": F.col("symbol"), "symbol": last_name})
    refined = add_indicators(named, keep=("_name",))
    columns = [c for c in names(REFINED_BARS) if c != "symbol"]
    return refined.select(*columns, F.col("_name").alias("symbol"), F.col("symbol").alias("series_symbol"))
