"""The day-range analyses over refined bars and the table previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.ranking import global_row_number, top_k
from marketbars.operators.sessions import between_days


def symbol_count(refined: DataFrame, start: int, end: int) -> DataFrame:
    """One row: the exact number of distinct symbols with a bar in [start, end]; 0 if none."""
    return between_days(refined, start, end).agg(F.count_distinct("symbol").alias("symbol_count"))


def peak_volume(refined: DataFrame, start: int, end: int) -> DataFrame:
    """Per symbol with a bar in the range, its largest single-day traded volume."""
    return between_days(refined, start, end).groupBy("symbol").agg(F.max("traded_volume").alias("peak_volume"))


def mean_volume(refined: DataFrame, start: int, end: int) -> DataFrame:
    """Per symbol with a bar in the range, the mean of its non-NULL daily volumes."""
    return between_days(refined, start, end).groupBy("symbol").agg(F.avg("traded_volume").alias("mean_volume"))


def top_by_peak_volume(refined: DataFrame, start: int, end: int, k: int = 1) -> DataFrame:
    """The `k` symbols with the largest peak day; NULL peaks last, ties by symbol."""
    return top_k(peak_volume(refined, start, end), [F.desc_nulls_last("peak_volume"), F.asc("symbol")], k)


def rank_by_mean_volume(refined: DataFrame, start: int, end: int) -> DataFrame:
    """Every symbol of the range with `rank_no` by mean volume, highest first,
    NULL means last, ties by symbol; rows come in rank order."""
    means = mean_volume(refined, start, end)
    return global_row_number(means, [F.desc_nulls_last("mean_volume"), F.asc("symbol")]).select(
        "symbol", "mean_volume", "rank_no"
    )


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """A handful of rows with all their columns, for checking a table by eye."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
