"""Market-wide views over refined bars: per day, per month, per weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import weekday_number
from marketbars.operators.ranking import top_k_per_group


def _day(day_key: str = "day_key"):
    return F.to_date(F.col(day_key), "yyyyMMdd")


def seasonal_month(refined: DataFrame) -> DataFrame:
    """Per calendar month (1-12), pooled over symbols and years: bars, mean change, mean volume."""
    return (
        refined.withColumn("month", F.substring("day_key", 5, 2).cast("int"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.avg("pct_change_1").alias("mean_change"),
            F.avg("traded_volume").alias("mean_volume"),
        )
    )


def seasonal_weekday(refined: DataFrame) -> DataFrame:
    """Per day of week (1 = Monday ... 7 = Sunday): bars, mean change, mean volume."""
    return (
        refined.withColumn("weekday", weekday_number(_day()))
        .groupBy("weekday")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.avg("pct_change_1").alias("mean_change"),
            F.avg("traded_volume").alias("mean_volume"),
        )
    )


def market_breadth(refined: DataFrame) -> DataFrame:
    """Per day: symbols with a bar, and how many rose, fell or held against their previous bar."""
    r = F.col("pct_change_1")
    return refined.groupBy("day_key").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(r > 0).alias("advancers"),
        F.count_if(r < 0).alias("decliners"),
        F.count_if(r == 0).alias("unchanged"),
    )


def daily_market_volume(refined: DataFrame) -> DataFrame:
    """Per day: symbols with a bar and their total traded volume (NULL if all NULL)."""
    return refined.groupBy("day_key").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("traded_volume").alias("total_volume"),
    )


def daily_volume_leaders(refined: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the `k` symbols with the largest volume (ties by symbol)."""
    traded = refined.where(F.col("traded_volume").isNotNull()).select("day_key", "symbol", "traded_volume")
    leaders = top_k_per_group(traded, ["day_key"], [F.desc("traded_volume"), F.asc("symbol")], k)
    return leaders.select("day_key", "rank_no", "symbol", "traded_volume")
