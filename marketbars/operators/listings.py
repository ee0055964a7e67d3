"""What was known of a symbol when it was put on a list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import day_of, is_missing, pct_change


def listing_performance(watchlist: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each list entry, the last close known when it was added, and the change since.

    Of the quotes fetched up to a moment, the one of the latest day counts, then the one
    fetched last. An entry without a quote keeps its row, with NULLs.

    Quotes are first reduced to the best one between two moments at which their symbol was
    added, in every task. So a symbol that is polled all day sends few rows, and the last
    value is carried over a row for each moment.
    """
    entries = watchlist.select("ticker", "list_name", "added_at").distinct()
    moments = entries.groupBy("ticker").agg(F.array_sort(F.collect_set("added_at")).alias("moments"))
    # The first moment that sees a quote; those after the last one have a place of their own.
    place = F.expr("size(filter(moments, x -> x < fetched_at))").alias("place")
    day = day_of("date").alias("day")
    known = quotes.where(~is_missing("close")).join(moments, "ticker").select("ticker", place, F.struct(day, "fetched_at", "source_file", "date", "close").alias("quote"))
    best = known.groupBy("ticker", "place").agg(F.max("quote").alias("quote"))

    places = moments.select("ticker", "moments", F.explode(F.sequence(F.lit(0), F.size("moments"))).alias("place"))
    of_symbol = Window.partitionBy("ticker")
    so_far = of_symbol.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    carried = places.join(best, ["ticker", "place"], "left").select(
        "ticker", F.get("moments", "place").alias("added_at"), F.max("quote").over(so_far).alias("then"), F.max("quote").over(of_symbol).alias("now")
    )
    key = lambda quote: F.date_format(f"{quote}.day", "yyyyMMdd")
    return entries.join(carried, ["ticker", "added_at"]).select(
        "ticker",
        "list_name",
        "added_at",
        key("then").alias("listing_day"),
        F.col("then.close").alias("listing_close"),
        key("now").alias("last_day"),
        F.col("now.close").alias("last_close"),
        pct_change("now.close", "then.close").alias("change_pct"),
    )
