"""Distinct raw files announced by the notification stream.

Each batch of notifications is decoded (see `operators.events`); usable
records under `raw/` are reduced to their earliest notification per path and
written under the batch id, and unusable ones go to an error output, never
dropped. The answer is the earliest notification per path over all batches,
so redeliveries, repeated rows and replays add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators.events import arrival_paths, raw_arrivals
from marketbars.schema import FILE_EVENTS
from marketbars.streaming.common import (
    create_batch_output,
    file_stream,
    read_batch_outputs,
    run_batches,
    write_batch_output,
)

SEEN = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("first_event_id", T.LongType()),
        T.StructField("first_received_at", T.TimestampNTZType()),
    ]
)


def _earliest(df: DataFrame, received: str, event: str) -> DataFrame:
    first = F.min(F.struct(F.col(received).alias("r"), F.col(event).alias("e")))
    return df.groupBy("path").agg(first.alias("_f")).select(
        "path", F.col("_f.e").alias("first_event_id"), F.col("_f.r").alias("first_received_at")
    )


def stream_new_files(
    spark: SparkSession,
    landing: str,
    path: str,
    errors_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    create_batch_output(spark, path, SEEN)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = arrival_paths(batch)
        write_batch_output(_earliest(raw_arrivals(decoded), "received_at", "event_id"), path, batch_id)
        write_batch_output(decoded.where(F.col("status") == "error"), errors_path, batch_id)

    return run_batches(
        file_stream(spark, landing, FILE_EVENTS, max_files_per_trigger), handle, checkpoint, available_now=available_now
    )


def new_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per distinct landed raw path with its earliest notification."""
    seen = read_batch_outputs(spark, path, SEEN)
    return _earliest(seen, "first_received_at", "first_event_id")
