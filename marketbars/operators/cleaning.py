"""Cleaning of vendor rows: empty bars, NaN, the adjusted close, repeated versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import all_missing, nan_to_null
from marketbars.schema import VENDOR_MEASURES


def drop_empty_bars(df: DataFrame, measures: Sequence[str] = VENDOR_MEASURES) -> DataFrame:
    """Drop a row only when every measure present is NULL or NaN; zero is a value."""
    present = [m for m in measures if m in df.columns]
    return df.where(~all_missing(present))


def cast_measures(df: DataFrame, measures: Sequence[str] = VENDOR_MEASURES) -> DataFrame:
    """Measures as doubles with NaN turned into NULL."""
    return df.withColumns(
        {m: nan_to_null(F.col(m).cast("double")) for m in measures if m in df.columns}
    )


def drop_adjusted_close(df: DataFrame) -> DataFrame:
    """Remove the vendor's adjusted close, under either spelling."""
    return df.drop("adj_close", "Adj Close")


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Keep one row per key: the one greatest in `order`, then in the remaining columns.

    Written as `max(struct(order..., rest...))` so the aggregate combines map-side:
    a key holding a large share of the rows (an index polled all day) is reduced in
    every task before the shuffle, and no task ever receives all of its rows.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)])
