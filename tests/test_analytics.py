import datetime as dt

from marketbars.operators import analytics, market, performance
from marketbars.operators.sessions import between_days
from marketbars.plans.refine import refine
from tests.bars import raw_frame


def _bars(spark, spec):
    """spec: (symbol, yyyyMMdd, close, volume) tuples, made up for the test."""
    rows = []
    for sym, key, close, volume in spec:
        d = dt.datetime.strptime(key, "%Y%m%d")
        rows.append((d, sym, close, close, close, close, volume, key))
    return refine(raw_frame(spark, rows))


def test_range_filter_keeps_both_ends(spark):
    refined = _bars(spark, [("A", k, 1.0, 1.0) for k in ("20251231", "20260101", "20260109", "20260110")])
    assert sorted(r.day_key for r in between_days(refined, 20260101, 20260109).collect()) == ["20260101", "20260109"]


def test_volume_analyses(spark):
    spec = [("A", f"2026010{i}", 1.0, 100.0) for i in (2, 5, 6)]
    spec += [("B", "20260102", 1.0, 250.0), ("B", "20260105", 1.0, 0.0)]
    spec += [("C", "20260102", 1.0, 250.0), ("C", "20260105", 1.0, None)]
    refined = _bars(spark, spec)
    assert analytics.symbol_count(refined, 20260101, 20260109).first().symbol_count == 3
    assert analytics.symbol_count(refined, 20250101, 20250109).first().symbol_count == 0
    top = analytics.top_by_peak_volume(refined, 20260101, 20260109).collect()
    assert [(r.symbol, r.peak_volume) for r in top] == [("B", 250.0)]
    ranking = analytics.rank_by_mean_volume(refined, 20260101, 20260109).collect()
    assert [(r.symbol, r.mean_volume, r.rank_no) for r in ranking] == [("C", 250.0, 1), ("B", 125.0, 2), ("A", 100.0, 3)]


def test_ranking_spans_many_ranges(spark):
    spec = [(f"S{i:03d}", "20260105", 1.0, float(i % 37)) for i in range(300)]
    spec += [("NULL", "20260105", 1.0, None)]
    ranking = analytics.rank_by_mean_volume(_bars(spark, spec), 20260101, 20260109).collect()
    assert [r.rank_no for r in ranking] == list(range(1, 302))
    expect = sorted(spec, key=lambda s: (s[3] is None, -(s[3] or 0), s[0]))
    assert [r.symbol for r in ranking] == [s[0] for s in expect]


def test_direction_and_leaders(spark):
    refined = _bars(spark, [("A", "20260105", 2.0, 5.0), ("B", "20260105", 2.0, 5.0), ("C", "20260105", 2.0, 9.0)])
    leaders = market.daily_volume_leaders(refined, k=2).collect()
    assert [(r.rank_no, r.symbol) for r in leaders] == [(1, "C"), (2, "A")]
    moves = performance.close_vs_open(refined).collect()
    assert {r.direction for r in moves} == {"flat"}


def test_correlation_of_constant_series_is_null(spark):
    refined = _bars(spark, [("K", f"202601{d:02d}", 5.0, float(d)) for d in range(5, 10)])
    row = performance.price_volume_correlation(refined).first()
    assert row.pairs == 5 and row.correlation is None


def test_bar_gaps_sum_to_coverage_gaps(spark, data_root):
    from pyspark.sql import functions as F

    from marketbars.operators.quality import bar_gaps, symbol_coverage
    from marketbars.plans.reports import raw_bars

    raw = raw_bars(spark, f"{data_root}/odd")
    gaps = {r.ticker: r.n for r in bar_gaps(raw, 1).groupBy("ticker").agg(F.sum("missing_sessions").alias("n")).collect()}
    for r in symbol_coverage(raw).collect():
        assert gaps.get(r.ticker, 0) == r.missing_days, r.ticker
