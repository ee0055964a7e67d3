"""Daily bars resampled into weekly and monthly bars per symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ohlcv(period: Column, name: str, refined: DataFrame) -> DataFrame:
    def first(value: str) -> Column:
        return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("day_key")))

    def last(value: str) -> Column:
        return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("day_key")))

    return (
        refined.withColumn(name, period)
        .groupBy("symbol", name)
        .agg(
            F.count(F.lit(1)).alias("bars"),
            first("open_price").alias("open"),
            F.max("high_price").alias("high"),
            F.min("low_price").alias("low"),
            last("close_price").alias("close"),
            F.sum("traded_volume").alias("volume"),
        )
    )


def monthly_bars(refined: DataFrame) -> DataFrame:
    """Per (symbol, yyyyMM): bars, first open, highest high, lowest low, last close, volume."""
    return _ohlcv(F.substring("day_key", 1, 6), "month", refined)


def weekly_bars(refined: DataFrame) -> DataFrame:
    """Per (symbol, Monday of the week), the same bar as `monthly_bars`."""
    day = F.to_date(F.col("day_key"), "yyyyMMdd")
    return _ohlcv(F.date_sub(day, F.weekday(day)), "week_start", refined)
