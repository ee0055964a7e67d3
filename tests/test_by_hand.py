"""Reports on a few bars whose results are worked out by hand. All symbols and values are made up."""

import datetime as dt
import re

import pytest

from marketbars.operators import analytics, market, performance, quality, resample, trusted
from marketbars.operators.reshape import unpivot_quotes
from marketbars.plans.ingest import load_raw_bars
from marketbars.plans.refine import refine
from tests.bars import NAN, day, feed_frame, feed_row, raw_frame

MONDAY = dt.date(2026, 1, 5)


def bar(symbol, i, close, volume=10.0, open_=None, high=None, low=None):
    d = day(i, MONDAY)
    prices = [close if x is None else x for x in (open_, high, low)]
    return (d, symbol, *prices, close, volume, f"{d:%Y%m%d}")


def refined(spark, *bars):
    return refine(raw_frame(spark, [*bars]))


def rows(df, *columns):
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    return sorted(found, key=lambda r: [(x is None, str(x)) for x in r])


@pytest.fixture(scope="module")
def two_symbols(spark):
    """A: 10, 12, none, 9 on its first four days; B: 5, 0, 5."""
    a = [bar("A", 0, 10.0, 1.0, 8.0), bar("A", 1, 12.0, 2.0, 12.0), bar("A", 2, None, None), bar("A", 3, 9.0, 4.0, 10.0)]
    b = [bar("B", 0, 5.0, 7.0), bar("B", 1, 0.0, 0.0), bar("B", 2, 5.0, 7.0)]
    return refined(spark, *a, *b).cache()


def test_changes_need_both_closes_and_no_zero(two_symbols):
    assert rows(two_symbols.where("symbol = 'A'"), "day_key", "pct_change_1") == [
        ("20260105", None), ("20260106", 20.0), ("20260107", None), ("20260108", None)
    ]
    assert rows(two_symbols.where("symbol = 'B'"), "day_key", "pct_change_1") == [
        ("20260105", None), ("20260106", -100.0), ("20260107", None)
    ]


def test_up_down_days(two_symbols):
    assert rows(performance.up_down_days(two_symbols)) == [("A", 4, 1, 1, 1), ("B", 3, 0, 0, 3)]


def test_drawdown_and_index(two_symbols):
    assert rows(performance.max_drawdown(two_symbols)) == [("A", 25.0), ("B", 100.0)]
    assert rows(performance.indexed_close(two_symbols), "symbol", "close_index") == [
        ("A", 100.0), ("A", 120.0), ("A", 90.0), ("A", None), ("B", 0.0), ("B", 100.0), ("B", 100.0)
    ]


def test_range_performance_and_gainers(two_symbols):
    gained = rows(performance.range_performance(two_symbols, 20260105, 20260108))
    assert [(r[0], r[-1]) for r in gained] == [("A", pytest.approx(-10.0)), ("B", 0.0)]
    top = performance.top_range_gainers(two_symbols, 20260105, 20260108, k=1).collect()
    assert [r["symbol"] for r in top] == ["B"]


def test_market_days(two_symbols):
    assert rows(market.daily_market_volume(two_symbols), "day_key", "total_volume")[:2] == [("20260105", 8.0), ("20260106", 2.0)]
    breadth = {r["day_key"]: r for r in market.market_breadth(two_symbols).collect()}
    assert tuple(breadth["20260106"])[1:4] == (2, 1, 1)


def test_volume_ranking_puts_ties_in_symbol_order_and_missing_last(spark):
    bars = refined(spark, bar("B", 0, 1.0, 5.0), bar("A", 0, 1.0, 5.0), bar("C", 0, 1.0, None), bar("D", 0, 1.0, 6.0))
    ranked = analytics.rank_by_mean_volume(bars, 20260101, 20260109)
    assert [(r["symbol"], r["rank_no"]) for r in ranked.orderBy("rank_no").collect()] == [("D", 1), ("A", 2), ("B", 3), ("C", 4)]


def test_weekly_and_monthly_bars(spark):
    bars = refined(spark, bar("A", 0, 2.0, 1.0, 1.0, 3.0, 0.5), bar("A", 4, 4.0, 2.0, 3.0, 9.0, 3.0), bar("A", 5, 5.0, 4.0))
    first = [r.asDict() for r in resample.weekly_bars(bars).collect() if r["volume"] == 3.0]
    assert [(r["open"], r["high"], r["low"], r["close"]) for r in first] == [(1.0, 9.0, 0.5, 4.0)]
    assert [(r["high"], r["close"], r["volume"]) for r in resample.monthly_bars(bars).collect()] == [(9.0, 5.0, 7.0)]


def test_constant_series_has_no_correlation_however_it_is_spread(spark):
    closes = {"A": 31.59, "B": 30.98, "C": 15.49}
    bars = raw_frame(spark, [bar(s, i, c, float(i)) for i in range(400) for s, c in closes.items()])
    spread = refine(bars).repartition(7, "day_key")
    assert rows(performance.price_volume_correlation(spread)) == [(s, 400, None) for s in closes]


def test_constant_change_has_no_risk(spark):
    bars = refined(spark, *[bar("A", i, float(2**i)) for i in range(9)]).repartition(5, "day_key")
    assert rows(performance.return_risk(bars)) == [("A", 8, 100.0, 0.0, None)]


def test_coverage_and_gaps(spark):
    # B trades on all eight sessions; A misses the second, and the fourth to sixth.
    bars = raw_frame(spark, [bar("B", i, 1.0) for i in range(8)] + [bar("A", i, 1.0) for i in (0, 2, 6)])
    assert rows(quality.symbol_coverage(bars)) == [("A", "20260105", "20260113", 3, 4), ("B", "20260105", "20260114", 8, 0)]
    assert rows(quality.bar_gaps(bars)) == [("A", "20260108", "20260112", 3)]


def feed(spark):
    """Deliveries of one bar over two hours, with a copy, an empty one, and a bad Saturday row."""
    d, at = day(0, MONDAY), lambda h, m: dt.datetime(2026, 1, 5, h, m)
    return feed_frame(
        spark,
        [
            feed_row("A", d, 1.0, at(10, 0), "raw/1"),
            feed_row("A", d, 1.0, at(10, 0), "raw/1"),
            feed_row("A", d, 1.0, at(10, 30), "raw/2"),
            feed_row("A", d, 2.0, at(11, 0), "raw/3"),
            (d, "A", *[NAN] * 3, None, None, None, at(11, 5), "raw/4"),
            feed_row("A", d, 2.0, at(12, 0), "raw/5"),
            feed_row("A", d, 3.0, at(12, 1), "raw/6"),
            feed_row("B", dt.datetime(2026, 1, 10, 3), -1.0, dt.datetime(2026, 1, 11), "raw/7", volume=-5.0, low=2.0, high=1.0),
        ],
    )


def test_revisions_within_and_across_hours(spark):
    found = rows(quality.bar_revisions(feed(spark)), "source_file", "prev_close", "close")
    assert found == [("raw/3", 1.0, 2.0), ("raw/6", 2.0, 3.0)]


def test_rule_counts(spark):
    assert dict(rows(quality.quality_rule_counts(feed(spark)))) == {
        "empty_bar": 1, "partial_bar": 0, "low_above_high": 1, "nonpositive_close": 1, "negative_volume": 1,
        "not_midnight": 1, "weekend_day": 1, "repeated_row": 1, "repeated_key": 6,
    }
    assert rows(quality.duplicate_bar_versions(feed(spark))) == [("A", "20260105", 7, 4, 6)]


def test_quality_alert_on_the_first_failure_after_a_faultless_day(spark):
    found = rows(quality.quality_monitor(feed(spark)).where("rule = 'negative_volume'"))
    assert [r[2:] for r in found] == [(7, 0, 0, 0, False), (1, 1, 7, 0, True)]


def test_scale_repair_needs_both_neighbours(spark):
    closes = [1.0, 100.0, None, 1.0, 90.0, 91.0]
    repaired = trusted.repair_scale(raw_frame(spark, [bar("A", i, c) for i, c in enumerate(closes)]))
    assert [(r["close"], r["scale_repaired"]) for r in repaired.orderBy("day_key").collect()] == [
        (1.0, False), (1.0, True), (None, False), (1.0, False), (90.0, False), (91.0, False)
    ]


def test_beta_of_the_market_itself_is_one(spark):
    one = refined(spark, *[bar("A", i, c) for i, c in enumerate([1.0, 2.0, 3.0, 3.0])], bar("B", 0, 1.0))
    found = {r["symbol"]: tuple(r)[1:] for r in trusted.market_beta(one).collect()}
    assert found["A"] == (3, pytest.approx(1.0), pytest.approx(1.0)) and found["B"] == (0, None, None)


def test_list_index_compounds_mean_changes(spark):
    bars = refined(spark, *[bar("A", i, c) for i, c in enumerate([1.0, 2.0, 1.0])], *[bar("B", i, 1.0) for i in range(3)])
    listed = spark.createDataFrame([("x", "A"), ("x", "A"), ("x", "B"), ("y", "a")], "list_name string, ticker string")
    assert rows(trusted.list_index(bars, listed)) == [("x", "20260106", 2, 50.0, 150.0), ("x", "20260107", 2, -25.0, 112.5)]


def test_current_bar_is_the_latest_that_is_not_empty(spark):
    assert rows(load_raw_bars(feed(spark)), "ticker", "close") == [("A", 3.0), ("B", -1.0)]


def test_unpivoted_frames_keep_empty_cells(spark):
    wide = spark.createDataFrame([(1, day(0, MONDAY), 1.5, NAN)], "run_id long, date timestamp_ntz, close__a_vs double, close__b_vs double")
    assert {r["ticker"] for r in unpivot_quotes(wide).collect()} == {"A.VS", "B.VS"}


def test_quality_report_takes_more_tasks_for_more_rows(spark):
    few, many = (quality.quality_rule_counts(feed(spark), rows_per_task=n) for n in (4, 1))
    tasks = [int(re.search(r"hashpartitioning\(ticker.*?, (\d+)\)", x._jdf.queryExecution().executedPlan().toString())[1]) for x in (few, many)]
    assert tasks == [feed(spark).count() // n + 1 for n in (4, 1)]
    assert rows(few) == rows(many)
