"""Approximate summaries for cheap monitoring at scale.

Sketches aggregate map-side into fixed-size buffers, so no group is ever
materialised whole, and daily sketches can be merged into longer periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import day_key
from marketbars.operators.cleaning import drop_empty_bars

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8%
# relative standard error, and small sets are counted nearly exactly.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_daily_symbols(feed: DataFrame) -> DataFrame:
    """Per day with non-empty rows, an HLL estimate of the distinct tickers."""
    bars = drop_empty_bars(feed).withColumn("day_key", day_key("date"))
    return bars.groupBy("day_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", HLL_LG_K)).cast("bigint").alias("symbols_approx")
    )


def approx_volume_quantiles(refined: DataFrame) -> DataFrame:
    """Per symbol: bars with a volume, and sketch estimates of the median and 90th
    percentile volume (each an actual volume of the symbol)."""
    traded = refined.where(F.col("traded_volume").isNotNull())
    q = F.percentile_approx("traded_volume", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        traded.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("symbol", "n", F.col("_q")[0].alias("median_volume"), F.col("_q")[1].alias("p90_volume"))
    )


def heavy_tickers(feed: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Tickers holding at least `threshold` of all rows, with their share.

    Counted per ticker with a map-side combine: each task sends one count per
    ticker, so even a ticker holding a third of the rows costs one small record
    per task. The total is a scalar subquery, not a join. The shares are exact,
    which is within any approximation bound asked of them.
    """
    total = feed.select(F.count(F.lit(1))).scalar()
    counts = feed.groupBy("ticker").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.select("ticker", (F.col("_rows") / total).alias("share_approx")).where(
        F.col("share_approx") >= threshold
    )
