"""What buying at new highs would have earned, against the market over the same days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import pct_change


def breakout_trades(known: DataFrame, refined: DataFrame, wait_days: int = 4, hold_bars: int = 30) -> DataFrame:
    """A trade for every bar of `known` that closes at its 30-bar high with 30 bars before it.

    It is entered at the symbol's first close in `refined` more than `wait_days` calendar
    days after the signal, when the signal was known for sure, and left `hold_bars` bars
    with a close later. Trades not entered or left yet have NULLs. `market_pct` joins the
    mean changes of all symbols on the days after the entry up to the exit.
    """
    date = F.to_date("day_key", "yyyyMMdd")
    signals = known.where("pct_change_30 is not null and close_price = max_close_30").select(
        "symbol", F.date_add(date, wait_days).alias("date"), F.col("day_key").alias("signal_day")
    )
    market = refined.groupBy("day_key").agg(F.avg("pct_change_1").alias("_change"))
    # One row for each market day, so a single task can multiply them up, and every task can hold them.
    level = F.product(1 + F.coalesce("_change", F.lit(0.0)) / 100).over(Window.orderBy("day_key"))
    levels = F.broadcast(market.select("day_key", level.alias("level")))
    point = F.struct(F.col("day_key").alias("day"), F.col("close_price").alias("close"), "level")
    bars = refined.where("close_price is not null").join(levels, "day_key").select("symbol", date.alias("date"), point.alias("bar"))
    # Signals and bars are sorted together once. A signal stands behind the bars of its date and has none itself.
    bar_after = lambda k: F.expr(
        f"lead(bar, {k}) IGNORE NULLS OVER (PARTITION BY symbol ORDER BY date, signal_day IS NOT NULL)"
    )
    met = signals.unionByName(bars, allowMissingColumns=True).select(
        "symbol", "signal_day", bar_after(1).alias("entry"), bar_after(1 + hold_bars).alias("exit")
    )
    return met.where("signal_day is not null").select(
        "symbol",
        "signal_day",
        F.col("entry.day").alias("entry_day"),
        F.col("entry.close").alias("entry_close"),
        F.col("exit.day").alias("exit_day"),
        F.col("exit.close").alias("exit_close"),
        pct_change("exit.close", "entry.close").alias("return_pct"),
        (100 * (F.col("exit.level") / F.col("entry.level") - 1)).alias("market_pct"),
    )


def trades_by_year(trades: DataFrame) -> DataFrame:
    """Per year of the signal: finished trades, their mean return and the market's."""
    return trades.groupBy(F.substring("signal_day", 1, 4).cast("int").alias("year")).agg(
        F.count("exit_day").alias("finished_trades"), F.avg("return_pct").alias("mean_return"), F.avg("market_pct").alias("mean_market")
    )
