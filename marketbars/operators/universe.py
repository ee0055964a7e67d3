"""The symbol universe: keeping only listed symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def in_universe(df: DataFrame, universe: DataFrame, on: str = "ticker", universe_col: str = "ticker") -> DataFrame:
    """Rows of `df` whose symbol equals a listed one exactly (case and spaces count).

    A left semi join against the distinct listed symbols, so a symbol listed twice never
    multiplies rows. Spark broadcasts the list while it is small; a longer one is
    shuffled, and a ticker that holds a large share of the rows is then split.
    """
    listed = universe.select(F.col(universe_col).alias(on)).where(F.col(on).isNotNull()).distinct()
    return df.join(listed, on=on, how="left_semi").select(*df.columns)
