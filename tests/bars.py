"""Small hand-built inputs for the tests. All symbols and values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from marketbars.schema import QUOTE_FEED, RAW_BARS

NAN = float("nan")


def day(i: int, start: dt.date = dt.date(2026, 1, 5)) -> dt.datetime:
    """The i-th weekday from `start`, at midnight."""
    d = start
    n = 0
    while n < i:
        d += dt.timedelta(days=1)
        if d.weekday() < 5:
            n += 1
    return dt.datetime(d.year, d.month, d.day)


def raw_rows(symbol: str, closes, start: dt.date = dt.date(2026, 1, 5)):
    rows = []
    for i, c in enumerate(closes):
        d = day(i, start)
        rows.append((d, symbol, c, c, c, c, 1000.0, d.strftime("%Y%m%d")))
    return rows


def raw_frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, RAW_BARS)


def feed_row(ticker, date, close, fetched, source, volume=100.0, open_=None, high=None, low=None, adj=None):
    return (
        date,
        ticker,
        close if open_ is None else open_,
        close if high is None else high,
        close if low is None else low,
        close,
        close if adj is None else adj,
        volume,
        fetched,
        source,
    )


def feed_frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, QUOTE_FEED)
