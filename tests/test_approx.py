import math

from pyspark.sql import functions as F

from marketbars.functions import day_key
from marketbars.operators import analytics
from marketbars.operators.approx import approx_daily_symbols, approx_volume_quantiles, heavy_tickers
from marketbars.operators.cleaning import drop_empty_bars
from marketbars.plans.reports import raw_bars, refined_bars
from marketbars.sources.readers import read_feed


def test_daily_symbols_within_bounds(spark, data_root):
    feed = read_feed(spark, f"{data_root}/sf0.1")
    exact = {
        r.day_key: r.n
        for r in drop_empty_bars(feed)
        .groupBy(day_key("date").alias("day_key"))
        .agg(F.count_distinct("ticker").alias("n"))
        .collect()
    }
    approx = {r.day_key: r.symbols_approx for r in approx_daily_symbols(feed).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        allowed = 1 if n <= 100 else 0.05 * n
        assert abs(approx[day] - n) <= allowed, (day, n, approx[day])


def test_volume_quantiles_rank_bound(spark, data_root):
    refined = refined_bars(spark, f"{data_root}/sf0.01")
    volumes = {}
    for r in refined.where(F.col("traded_volume").isNotNull()).select("symbol", "traded_volume").collect():
        volumes.setdefault(r.symbol, []).append(r.traded_volume)
    for r in approx_volume_quantiles(refined).collect():
        values = sorted(volumes[r.symbol])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.median_volume), (0.9, r.p90_volume)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_tickers(spark, data_root):
    feed = read_feed(spark, f"{data_root}/sf0.01")
    total = feed.count()
    shares = {r.ticker: r.n / total for r in feed.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.ticker: r.share_approx for r in heavy_tickers(feed, 0.05).collect()}
    assert {t for t, s in shares.items() if s >= 0.05} <= set(got)
    assert all(shares[t] >= 0.04 and abs(shares[t] - s) <= 0.01 for t, s in got.items())


def test_previews_are_rows_of_their_tables(spark, data_root):
    raw = raw_bars(spark, f"{data_root}/odd")
    rows = analytics.preview(raw, 10).collect()
    assert len(rows) == 10 and len(set(rows)) == 10
    keys = {(r.ticker, r.day_key): r for r in raw.collect()}
    assert all(keys[(r.ticker, r.day_key)] == r for r in rows)
