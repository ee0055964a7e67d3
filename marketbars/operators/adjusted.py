"""Prices adjusted for dividends and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def adjust_prices(raw: DataFrame) -> DataFrame:
    """Raw bars with adjusted prices and their `adjust_factor`; `adj_close` is used up.

    A bar's factor is adj_close / close. Where either is missing or the close is 0, the
    factor of the symbol's nearest earlier bar stands in, else that of the nearest later
    one, else 1. Volume is left as it is.
    """
    bars = Window.partitionBy("ticker").orderBy("day_key")
    own = raw.withColumn("_own", F.try_divide("adj_close", "close"))
    so_far = F.last("_own", ignorenulls=True).over(bars.rowsBetween(Window.unboundedPreceding, 0))
    later = F.expr("lead(_own) IGNORE NULLS OVER (PARTITION BY ticker ORDER BY day_key)")
    factor = F.col("adjust_factor")
    prices = {p: F.col(p) * factor for p in ("open", "high", "low")}
    return (
        own.withColumn("adjust_factor", F.coalesce(so_far, later, F.lit(1.0)))
        .withColumns({**prices, "close": F.coalesce("adj_close", F.col("close") * factor)})
        .drop("_own", "adj_close")
    )
