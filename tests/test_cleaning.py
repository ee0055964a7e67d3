import datetime as dt

from pyspark.sql import functions as F

from marketbars.operators.cleaning import cast_measures, drop_adjusted_close, drop_empty_bars
from marketbars.operators.reshape import grid_symbols, symbol_of_code, unpivot_quotes
from marketbars.operators.universe import in_universe
from marketbars.plans.ingest import grid_bars, load_raw_bars
from marketbars.schema import WATCHLIST
from tests.bars import NAN, feed_frame, feed_row

D = dt.datetime(2026, 1, 2)
T0 = dt.datetime(2026, 1, 2, 18, 0)
T1 = dt.datetime(2026, 1, 3, 6, 0)


def test_empty_rows_and_nan(spark):
    rows = [
        # all six missing: dropped
        (D, "AAAA3.VS", None, NAN, None, NAN, None, NAN, T0, "raw/a"),
        # only volume, set to zero: kept
        (D, "BBBB3.VS", None, None, None, None, None, 0.0, T0, "raw/a"),
        # only the adjusted close: kept, then the column is dropped
        (D, "CCCC3.VS", None, None, None, None, 5.0, None, T0, "raw/a"),
        # NaN close becomes NULL
        (D, "DDDD3.VS", 1.0, 2.0, 0.5, NAN, 1.0, 10.0, T0, "raw/a"),
    ]
    out = drop_adjusted_close(cast_measures(drop_empty_bars(feed_frame(spark, rows))))
    got = {r.ticker: r for r in out.collect()}
    assert sorted(got) == ["BBBB3.VS", "CCCC3.VS", "DDDD3.VS"]
    assert "adj_close" not in out.columns
    assert got["DDDD3.VS"].close is None and got["BBBB3.VS"].volume == 0.0


def test_latest_version_wins(spark):
    rows = [
        feed_row("ABCD3.VS", D, 10.0, T0, "raw/day_key=20260102/run-1.parquet"),
        feed_row("ABCD3.VS", D, 11.0, T1, "raw/day_key=20260102/run-2.parquet"),
        feed_row("ABCD3.VS", D, 11.0, T1, "raw/day_key=20260102/run-2.parquet"),
        # same fetch time: the greater file name wins
        feed_row("WXYZ3.VS", D, 1.0, T0, "raw/a.parquet"),
        feed_row("WXYZ3.VS", D, 2.0, T0, "raw/b.parquet"),
        # a later but empty refetch does not replace the bar
        (D, "ABCD3.VS", None, None, None, None, None, None, dt.datetime(2026, 1, 9), "raw/late.parquet"),
        # 03:00 on the same day is the same bar
        feed_row("ABCD3.VS", D.replace(hour=3), 9.0, dt.datetime(2026, 1, 2, 12), "raw/c.parquet"),
        # case and spaces count
        feed_row("abcd3.vs", D, 3.0, T0, "raw/a.parquet"),
    ]
    got = {(r.ticker, r.day_key): r for r in load_raw_bars(feed_frame(spark, rows)).collect()}
    assert set(got) == {("ABCD3.VS", "20260102"), ("WXYZ3.VS", "20260102"), ("abcd3.vs", "20260102")}
    assert got[("ABCD3.VS", "20260102")].close == 11.0
    assert got[("WXYZ3.VS", "20260102")].close == 2.0


def test_universe_semi_join_does_not_multiply(spark):
    feed = feed_frame(spark, [feed_row("ABCD3.VS", D, 1.0, T0, "f"), feed_row("ZZZZ3.VS", D, 1.0, T0, "f")])
    listed = spark.createDataFrame(
        [("ABCD3.VS", "core", T0), ("ABCD3.VS", "watch", T0), ("abcd3.vs", "core", T0)], WATCHLIST
    )
    out = in_universe(feed, listed)
    assert out.columns == feed.columns
    assert [r.ticker for r in out.collect()] == ["ABCD3.VS"]


def test_symbol_codes():
    assert symbol_of_code("abcd3_vs") == "ABCD3.VS"
    assert grid_symbols(["run_id", "date", "adj_close__ab_cd3_vs", "close__ab_cd3_vs"]) == {"ab_cd3_vs": "AB_CD3.VS"}


MEASURES = ["open", "high", "low", "close", "adj_close", "volume"]


def _measure_first(pivoted: str) -> str:
    """`abcd3_vs_open` (pivot output) -> `open__abcd3_vs`."""
    for m in sorted(MEASURES, key=len, reverse=True):
        if pivoted.endswith("_" + m):
            return f"{m}__{pivoted[: -len(m) - 1]}"
    raise ValueError(pivoted)


def test_pivot_then_unpivot_round_trips(spark):
    bars = spark.createDataFrame(
        [(1, D, "ABCD3.VS", 1.0, 2.0, 0.5, 1.5, 1.4, 100.0), (1, D, "WXYZ11.VS", 3.0, 4.0, 2.5, 3.5, NAN, 0.0)],
        "run_id long, date timestamp_ntz, ticker string, open double, high double, low double, close double, "
        "adj_close double, volume double",
    )
    code = F.regexp_replace(F.lower("ticker"), r"\.", "_")
    wide = bars.withColumn("code", code).groupBy("run_id", "date").pivot("code").agg(*[F.first(m).alias(m) for m in MEASURES])
    wide = wide.select("run_id", "date", *[F.col(c).alias(_measure_first(c)) for c in wide.columns[2:]])
    long = unpivot_quotes(wide).select("run_id", "date", "ticker", *MEASURES)
    assert sorted(map(str, long.collect())) == sorted(map(str, bars.collect()))


def test_grid_bars_newest_session_for_listed_symbols(spark):
    wide = spark.createDataFrame(
        [
            (1, dt.datetime(2026, 1, 2), 1.0, 2.0, 9.0, NAN),
            (2, dt.datetime(2026, 1, 2), 1.5, 2.5, 9.0, NAN),
            (2, dt.datetime(2026, 1, 5), 1.6, NAN, NAN, NAN),
        ],
        "run_id long, date timestamp_ntz, close__abcd3_vs double, open__abcd3_vs double, close__wxyz3_vs double, volume__wxyz3_vs double",
    )
    listed = spark.createDataFrame([("ABCD3.VS", "core", T0), ("ABCD3.VS", "x", T0)], WATCHLIST)
    newest = grid_bars(wide, listed, sessions=1).collect()
    assert [(r.ticker, r.day_key, r.close) for r in newest] == [("ABCD3.VS", "20260105", 1.6)]
    every = sorted((r.day_key, r.close) for r in grid_bars(wide, listed, sessions=None).collect())
    assert every == [("20260102", 1.5), ("20260105", 1.6)]
