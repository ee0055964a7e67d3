"""Declared schemas of every table the library reads or writes.

Readers, writers and table declarations all use these, so a landed file
whose columns drift fails loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five bar measures, and the six the vendor delivers (with adjusted close).
MEASURES = ("open", "high", "low", "close", "volume")
VENDOR_MEASURES = ("open", "high", "low", "close", "adj_close", "volume")

QUOTE_FEED = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_BARS = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("day_key", T.StringType()),
    ]
)

REFINED_BARS = T.StructType(
    [
        T.StructField("bar_ts", T.TimestampNTZType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("traded_volume", T.DoubleType()),
        T.StructField("price_range", T.DoubleType()),
        T.StructField("pct_change_1", T.DoubleType()),
        T.StructField("pct_change_30", T.DoubleType()),
        T.StructField("pct_change_60", T.DoubleType()),
        T.StructField("max_close_30", T.DoubleType()),
        T.StructField("min_close_30", T.DoubleType()),
        T.StructField("day_key", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

FILE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The part of an object-store notification the arrival trigger reads.
NOTIFICATION = T.StructType(
    [
        T.StructField(
            "Records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("eventTime", T.StringType()),
                        T.StructField("eventName", T.StringType()),
                        T.StructField(
                            "s3",
                            T.StructType(
                                [
                                    T.StructField(
                                        "bucket",
                                        T.StructType([T.StructField("name", T.StringType())]),
                                    ),
                                    T.StructField(
                                        "object",
                                        T.StructType(
                                            [
                                                T.StructField("key", T.StringType()),
                                                T.StructField("size", T.LongType()),
                                            ]
                                        ),
                                    ),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("receipt", T.StringType()),
    ]
)


def ddl(schema: T.StructType, exclude: tuple[str, ...] = ()) -> str:
    """Column list of a schema as SQL DDL text, for CREATE TABLE."""
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in exclude
    )


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
