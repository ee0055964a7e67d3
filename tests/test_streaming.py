import datetime as dt
import os
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from marketbars.schema import names
from marketbars.session import Workspace
from marketbars.streaming import (
    landing_counts,
    new_raw_files,
    stream_landing_counts,
    stream_new_files,
)
from tests.bars import NAN, day, feed_frame

FEED_ARROW = pa.schema(
    [
        ("date", pa.timestamp("us")),
        ("ticker", pa.string()),
        *[(m, pa.float64()) for m in ("open", "high", "low", "close", "adj_close", "volume")],
        ("fetched_at", pa.timestamp("us")),
        ("source_file", pa.string()),
    ]
)


def _files():
    """Landed vendor files, made up for the test: daily files, late and corrected
    bars, an empty refetch and repeated rows."""
    rng = random.Random(11)
    files = {}
    for i in range(90):
        d = day(i, dt.date(2025, 9, 1))
        name = f"raw/day_key={d:%Y%m%d}/run-{i:04d}.parquet"
        rows = []
        for sym in ("ABCD3.VS", "WXYZ11.VS"):
            c = 10 + rng.random()
            rows.append((d, sym, c, c + 1, c - 1, c, c, 1000.0 * (i % 5), d + dt.timedelta(hours=30), name))
        files[name] = rows
    # A correction of day 10 and a first, late delivery for a new symbol on day 20.
    d10, d20 = day(10, dt.date(2025, 9, 1)), day(20, dt.date(2025, 9, 1))
    files["raw/late/fix-1.parquet"] = [
        (d10, "ABCD3.VS", 50.0, 51.0, 49.0, 50.0, 50.0, 7.0, d10 + dt.timedelta(days=25), "raw/late/fix-1.parquet"),
        (d20, "NEWS3.VS", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, d20 + dt.timedelta(days=9), "raw/late/fix-1.parquet"),
    ]
    # A later refetch that came back empty never replaces a bar.
    files["raw/late/empty.parquet"] = [
        (d10, "ABCD3.VS", NAN, None, None, None, None, NAN, d10 + dt.timedelta(days=40), "raw/late/empty.parquet")
    ] * 2
    return files


def _land(folder, files, names_):
    os.makedirs(folder, exist_ok=True)
    for name in names_:
        rows = files[name]
        table = pa.Table.from_pylist([dict(zip(FEED_ARROW.names, r)) for r in rows], schema=FEED_ARROW)
        pq.write_table(table, os.path.join(folder, name.replace("/", "_")))


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_counts(spark):
    ws = Workspace(spark, "test-landing")
    files = _files()
    landing = _local(ws.path("landing"))
    _land(landing, files, list(files)[:50])
    stream_landing_counts(spark, landing, ws.path("landed"), ws.path("ckpt"), max_files_per_trigger=9).awaitTermination()
    _land(landing, files, list(files)[50:])
    stream_landing_counts(spark, landing, ws.path("landed"), ws.path("ckpt")).awaitTermination()
    everything = feed_frame(spark, [r for rows in files.values() for r in rows])
    want = everything.groupBy(F.date_format(F.to_date("date"), "yyyyMMdd").alias("day_key")).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("ticker").alias("tickers"),
    )
    assert _rows(landing_counts(spark, ws.path("landed"))) == _rows(want)


def test_new_raw_files_reported_once(spark):
    ws = Workspace(spark, "test-new-files")
    landing = _local(ws.path("landing"))
    os.makedirs(landing, exist_ok=True)
    t = dt.datetime(2026, 1, 2, 6, 0)

    def note(key):
        return '{"Records": [{"s3": {"bucket": {"name": "lake"}, "object": {"key": "%s"}}}]}' % key

    # Notifications made up for the test: a redelivery, a repeated row, a bad key, a refined file.
    batches = [
        [(1, t, note("raw/a.parquet")), (2, t, note("raw/b%zz.parquet"))],
        [(3, t + dt.timedelta(hours=1), note("raw/c.parquet")), (1, t + dt.timedelta(hours=2), note("raw/a.parquet"))],
        [(3, t + dt.timedelta(hours=1), note("raw/c.parquet")), (4, t, note("refined/d.parquet"))],
    ]
    schema = pa.schema([("event_id", pa.int64()), ("received_at", pa.timestamp("us")), ("payload", pa.string())])
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        pq.write_table(table, os.path.join(landing, f"events-{i}.parquet"))
        stream_new_files(spark, landing, ws.path("seen"), ws.path("errors"), ws.path("ckpt")).awaitTermination()
    got = [(r.path, r.first_event_id, r.first_received_at) for r in new_raw_files(spark, ws.path("seen")).orderBy("path").collect()]
    assert got == [("s3://lake/raw/a.parquet", 1, t), ("s3://lake/raw/c.parquet", 3, t + dt.timedelta(hours=1))]
    assert spark.read.parquet(ws.path("errors")).count() == 1
