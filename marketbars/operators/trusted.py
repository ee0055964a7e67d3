"""Bars repaired for research, and measures of symbols against the whole market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import correlation, varies

PRICES = ("open", "high", "low", "close")


def repair_scale(raw: DataFrame, factor: int = 10, divisor: int = 100) -> DataFrame:
    """Divide the prices of bars that were delivered far too large; adds `scale_repaired`.

    A bar is off scale if its close is more than `factor` times the nearest earlier and the
    nearest later close of its symbol; where only one exists, that one decides.
    """
    bars = Window.partitionBy("ticker").orderBy("day_key")
    earlier = F.last("close", ignorenulls=True).over(bars.rowsBetween(Window.unboundedPreceding, -1))
    # An offset, unlike a frame that runs to the end, isn't worked out anew for every bar.
    later = F.expr("lead(close) IGNORE NULLS OVER (PARTITION BY ticker ORDER BY day_key)")
    above = lambda other: F.col("close") > factor * F.col(other)
    off_scale = F.coalesce(
        F.coalesce(above("_earlier"), above("_later")) & F.coalesce(above("_later"), above("_earlier")), F.lit(False)
    )
    found = raw.withColumns({"_earlier": earlier, "_later": later}).withColumn("scale_repaired", off_scale)
    repaired = {p: F.when(F.col("scale_repaired"), F.col(p) / divisor).otherwise(F.col(p)) for p in PRICES}
    return found.withColumns(repaired).drop("_earlier", "_later")


def market_beta(refined: DataFrame) -> DataFrame:
    """Per symbol, how its daily change follows the mean change of all symbols that day.

    beta is the covariance with the market over the market's variance. It and the
    correlation are NULL with fewer than two days or a market that never differs; a symbol
    that never differs has beta 0 and no correlation.
    """
    change = F.col("pct_change_1")
    market = refined.groupBy("day_key").agg(F.avg(change).alias("_market"))
    days = refined.select("symbol", "day_key", "pct_change_1").join(market, "day_key")
    at_change = F.when(change.isNotNull(), F.col("_market"))
    beta = F.when(varies(change), F.covar_pop(change, at_change) / F.var_pop(at_change)).otherwise(F.lit(0.0))
    return days.groupBy("symbol").agg(
        F.count(change).alias("n_days"),
        F.when(varies(at_change), beta).alias("beta"),
        correlation(change, at_change).alias("market_correlation"),
    )


def list_index(refined: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each list's daily index from 100: every member with a change that day weighs the same."""
    members = watchlist.select("list_name", F.col("ticker").alias("symbol")).distinct()
    changes = refined.where("pct_change_1 is not null").select("symbol", "day_key", "pct_change_1")
    days = changes.join(members, "symbol").groupBy("list_name", "day_key").agg(
        F.count("*").alias("members"), F.avg("pct_change_1").alias("mean_change")
    )
    so_far = Window.partitionBy("list_name").orderBy("day_key").rowsBetween(Window.unboundedPreceding, 0)
    level = 100 * F.product(1 + F.col("mean_change") / 100).over(so_far)
    return days.withColumn("index_level", level)
