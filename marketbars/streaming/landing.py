"""Running counts of landed vendor rows, files and symbols per trading day.

Each batch leaves one row for each (day, file) with its number of rows, and one for each
(day, symbol). A symbol that is polled all day, or a file with thousands of symbols,
adds only one row of each kind to a day, and a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions import day_key
from marketbars.schema import QUOTE_FEED, names
from marketbars.streaming.common import (
    create_batch_output,
    file_stream,
    read_batch_outputs,
    run_batches,
    write_batch_output,
)

LANDED = T.StructType(
    [
        T.StructField("day_key", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def reduce_landed(batch: DataFrame) -> DataFrame:
    """Rows of each file by day, and the symbols of each day (counted as no further rows)."""
    rows = batch.select(day_key("date").alias("day_key"), "source_file", "ticker")
    files = rows.groupBy("day_key", F.col("source_file").alias("name")).agg(F.count("*").alias("rows"))
    symbols = rows.select("day_key", F.col("ticker").alias("name")).distinct().withColumn("rows", F.lit(0).cast("long"))
    columns = names(LANDED)
    return files.withColumn("kind", F.lit("file")).select(*columns).unionByName(
        symbols.withColumn("kind", F.lit("symbol")).select(*columns)
    )


def stream_landing_counts(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    create_batch_output(spark, path, LANDED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(reduce_landed(batch), path, batch_id)

    return run_batches(
        file_stream(spark, landing, QUOTE_FEED, max_files_per_trigger), handle, checkpoint, available_now=available_now
    )


def landing_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per day: rows landed (repeats and empty rows included), distinct files, distinct tickers."""
    landed = read_batch_outputs(spark, path, LANDED)
    named = lambda kind: F.when(F.col("kind") == kind, F.col("name"))
    return landed.groupBy("day_key").agg(
        F.sum("rows").alias("rows_landed"),
        F.count_distinct(named("file")).alias("files"),
        F.count_distinct(named("symbol")).alias("tickers"),
    )
