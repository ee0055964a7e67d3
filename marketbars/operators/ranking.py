"""Ranking: a gap-free 1..n position over a whole DataFrame, and top-k.

`Window.orderBy` without a partition moves every row into one task. Instead the
rows are range-partitioned on the ranking order, each range is numbered in its
own task, and each range's offset comes from a table of one count per range,
which is bounded by the number of ranges and so safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "rank_no", ranges: int | None = None) -> DataFrame:
    """Add `out` = 1-based position of each row in `order` (ties keep a fixed order
    only if `order` is total). Returns rows ordered by `out`."""
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed so the sampled range bounds are computed once: the counts and
    # the numbered rows must see the same split.
    ranged = (
        df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(
        out,
        (F.col("_offset") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))).cast("int"),
    )
    return numbered.drop("_range", "_offset").orderBy(out)


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str | None = None) -> DataFrame:
    """The first `k` rows in `order`, optionally numbered 1..k.

    Planned as a distributed top-k (each task keeps k rows), so the numbering
    window only ever sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    if out is None:
        return head
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, out: str = "rank_no") -> DataFrame:
    """The first `k` rows of each group; `row_number <= k` lets Spark cut each
    group to k rows in every task before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k).withColumn(out, F.col(out).cast("int"))
