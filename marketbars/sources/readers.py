"""Reading landed files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketbars.schema import FILE_EVENTS, QUOTE_FEED, WATCHLIST


def read_quotes(spark: SparkSession, path: str, schema: T.StructType = QUOTE_FEED, fmt: str = "parquet") -> DataFrame:
    """Landed vendor quotes read against a declared schema, never inferred."""
    return spark.read.schema(schema).format(fmt).load(path)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long vendor feed: one row per (landed file, symbol, bar)."""
    return read_quotes(spark, _table_path(data_dir, "quote_feed"))


def read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide vendor download frames. Their columns name the symbols, so the
    schema comes from the file footer rather than a fixed declaration."""
    return spark.read.parquet(_table_path(data_dir, "quote_grid"))


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(WATCHLIST).parquet(_table_path(data_dir, "watchlist"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FILE_EVENTS).parquet(_table_path(data_dir, "file_events"))
