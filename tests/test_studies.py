"""Adjusted, continued, withdrawn and compared bars against reference SQL and worked examples."""

import datetime as dt

import numpy as np
import pytest

from marketbars.operators.breakouts import breakout_trades, trades_by_year
from marketbars.operators.peers import closest_peers
from marketbars.operators.renames import continuations, continuous_bars, series_of
from marketbars.plans import studies, studies_sql
from marketbars.plans.ingest import load_raw_bars
from marketbars.plans.refine import refine
from marketbars.plans.storage import store_raw_bars, store_refined_bars
from marketbars.plans.withdraw import withdraw_deliveries
from marketbars.session import Workspace
from marketbars.sources.catalog import read_table
from tests.bars import day, feed_frame, feed_row, raw_frame, raw_rows
from tests.compare import diff_rows, duckdb_rows

CASES = {
    "adjusted_refined": (studies.run_adjusted_refined, studies_sql.ADJUSTED_REFINED_SQL),
    "continuous_refined": (studies.run_continuous_refined, studies_sql.CONTINUOUS_REFINED_SQL),
    "closest_peer": (studies.run_closest_peer, studies_sql.CLOSEST_PEER_SQL),
    "withdraw_delivery": (studies.run_withdraw_delivery, studies_sql.WITHDRAW_DELIVERY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    found = job(spark, f"{data_root}/{scale}")
    columns, expected = duckdb_rows(f"{data_root}/{scale}", sql)
    assert found.columns == list(columns)
    problems = diff_rows([tuple(r) for r in found.collect()], expected)
    assert not problems, problems


def key(i, start=dt.date(2026, 1, 5)):
    return f"{day(i, start):%Y%m%d}"


def test_renamed_symbols_keep_their_history(spark):
    later = lambda i: day(i).date()
    rows = [
        *raw_rows("M", [50.0] * 30),  # trades throughout, so every weekday is a market day
        *raw_rows("A", [10.0, 11.0]),
        *raw_rows("B", [11.5, 12.0], later(3)),  # follows A: 11.5 lies 4.5% above 11
        *raw_rows("C", [11.6], later(3)),  # further away than B
        *raw_rows("D", [12.0, 12.6], later(6)),  # follows B
        *raw_rows("E", [12.6], later(18)),  # eleven market days after D's end
        *raw_rows("F", [60.0], later(3)),  # too far from every price
    ]
    bars, ws = refine(raw_frame(spark, rows)), Workspace(spark, "test")
    links = continuations(bars)
    assert {(r["symbol"], r["next_symbol"]) for r in links.collect()} == {("A", "B"), ("B", "D")}
    found = {(r["symbol"], r["day_key"]): r for r in continuous_bars(bars, series_of(links, ws)).collect()}
    assert len(found) == len(rows)
    assert {s: r["series_symbol"] for (s, _), r in found.items()} == dict(A="D", B="D", C="C", D="D", E="E", F="F", M="M")
    assert found["B", key(3)]["pct_change_1"] == pytest.approx(0.5 / 11 * 100)
    assert found["D", key(6)]["min_close_30"] == 10
    assert found["E", key(18)]["pct_change_1"] is None


def test_peers_across_blocks_are_the_best_of_all_pairs(spark):
    rng, start = np.random.default_rng(5), dt.date(2024, 1, 1)
    moves = {f"S{i:02}": rng.normal(size=200) for i in range(30)}
    moves["S07"] = moves["S21"] * 2 + rng.normal(size=200) / 5
    moves["FLAT"] = np.full(200, 0.1)
    kept = {s: rng.random(200) < 0.9 for s in moves}
    rows = [(s, key(i, start), float(x)) for s, all_moves in moves.items() for i, x in enumerate(all_moves) if kept[s][i]]
    rows += [("SHORT", key(i, start), float(i)) for i in range(119)]
    refined = spark.createDataFrame(rows, "symbol string, day_key string, pct_change_1 double")
    found = {r["symbol"]: r for r in closest_peers(refined, Workspace(spark, "test"), block=8).collect()}
    assert found.keys() == moves.keys() - {"FLAT"}
    for symbol, row in found.items():
        both = {s: kept[s] & kept[symbol] for s in found if s != symbol}
        all_pairs = {s: np.corrcoef(moves[s][at], moves[symbol][at])[0, 1] for s, at in both.items()}
        peer = max(all_pairs, key=all_pairs.get)
        assert (row["peer"], row["n_days"]) == (peer, both[peer].sum())
        assert row["correlation"] == pytest.approx(all_pairs[peer])
    assert found["S07"]["peer"] == "S21"


def test_trades_at_new_highs(spark):
    closes = [10.0] * 30 + [11.0, 10.0, 10.0, 10.0, 12.0, *[10.0] * 29, 15.0]
    bars = refine(raw_frame(spark, [*raw_rows("A", closes), *raw_rows("B", [5.0] * 65)]))
    known = bars.where(f"symbol = 'A' and day_key in ('{key(30)}', '{key(31)}', '{key(64)}')")
    found = {r["signal_day"]: r for r in breakout_trades(known, bars).collect()}
    assert found.keys() == {key(30), key(64)}
    # day(30) is a Monday: four days later is Friday, day(34), so the next Monday is the first entry.
    assert day(30).weekday() == 0
    first, last = found[key(30)], found[key(64)]
    assert (first["entry_day"], first["entry_close"], first["exit_day"]) == (key(35), 10, None)
    assert (first["return_pct"], first["market_pct"], last["entry_day"], last["exit_day"]) == (None,) * 4
    shorter = {r["signal_day"]: r for r in breakout_trades(known, bars, hold_bars=29).collect()}[key(30)]
    # The market is the mean of A, which rose by half, and B, which stood still.
    assert (shorter["exit_day"], shorter["return_pct"], shorter["market_pct"]) == (key(64), pytest.approx(50), pytest.approx(25))
    assert [tuple(r) for r in trades_by_year(breakout_trades(known, bars)).collect()] == [(2026, 0, None, None)]


def test_trades_sort_each_symbol_once(spark):
    bars = refine(raw_frame(spark, raw_rows("A", [10.0] * 40))).localCheckpoint()
    plan = breakout_trades(bars, bars)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(symbol") == 1


def test_trades_across_gaps_and_missing_values(spark):
    # Bars made up for the test: days without a bar or a close, and bars without a symbol.
    rng = np.random.default_rng(7)
    rows = [
        (symbol, key(i), None if rng.random() < 0.2 else float(rng.integers(1, 9)), float(rng.normal()))
        for symbol in ("A", "B", None) for i in range(80) if rng.random() < 0.8
    ]
    bars = spark.createDataFrame(rows, "symbol string, day_key string, close_price double, pct_change_1 double")
    known = bars.selectExpr("*", "close_price as max_close_30", "pct_change_1 as pct_change_30")
    expected = set()
    for symbol, signal_day, close, _ in rows:
        if close is not None:
            known_by = f"{dt.datetime.strptime(signal_day, '%Y%m%d') + dt.timedelta(days=4):%Y%m%d}"
            later = sorted((d, c) for s, d, c, _ in rows if s == symbol and d > known_by and c is not None)
            entry, left = (later[k] if k < len(later) else (None, None) for k in (0, 5))
            expected.add((symbol, signal_day, *entry, *left))
    found = breakout_trades(known, bars, hold_bars=5).drop("return_pct", "market_pct").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_withdrawn_deliveries(spark):
    fetched = lambda i: day(i) + dt.timedelta(hours=20)
    rows = [feed_row("A", day(i), 10.0 + i, fetched(i), f"f{i}") for i in range(5)]
    rows += [
        feed_row("A", day(1), 99.0, fetched(6), "bad"),  # a faulty correction
        feed_row("A", day(5), 98.0, fetched(6), "bad"),  # the only bar of its day
        feed_row("A", day(2), 97.0, fetched(6), "bad"),
        feed_row("A", day(2), 20.0, fetched(7), "bad"),  # of the same file, but fetched later
    ]
    feed, ws = feed_frame(spark, rows), Workspace(spark, "test")
    raw_name = store_raw_bars(spark, load_raw_bars(feed), ws)
    refined_name = store_refined_bars(spark, refine(read_table(spark, raw_name)), ws)
    stand = lambda: sorted((r["day_key"], r["close_price"], r["pct_change_1"]) for r in read_table(spark, refined_name).collect())
    before = stand()
    withdraw_deliveries(spark, feed, [fetched(30).date()], ws)
    assert stand() == before
    first_day = lambda: spark.read.parquet(f"{ws.path('refined_bars')}/day_key={key(0)}").inputFiles()
    untouched = first_day()
    for _ in range(2):
        withdraw_deliveries(spark, feed, [fetched(6).date()], ws)
        assert [x[:2] for x in stand()] == [(key(0), 10), (key(1), 11), (key(2), 20), (key(3), 13), (key(4), 14)]
        assert stand()[1][2] == pytest.approx(10)
    assert first_day() == untouched
    assert read_table(spark, raw_name).count() == 5


def test_breakout_study_runs_over_the_whole_feed(spark, data_root):
    trades = studies.run_breakout_study(spark, f"{data_root}/sf0.001")
    assert trades.count() == trades.select("symbol", "signal_day").distinct().count() > 0
    assert trades.where("entry_day <= signal_day or exit_day <= entry_day").isEmpty()


def test_peers_compared_a_few_at_a_time_are_the_same(spark):
    moves = np.random.default_rng(6).normal(size=(40, 10))
    rows = [(f"S{s:02}", key(i), float(x)) for s, all_moves in enumerate(moves) for i, x in enumerate(all_moves)]
    refined = spark.createDataFrame(rows, "symbol string, day_key string, pct_change_1 double")
    found = closest_peers(refined, Workspace(spark, "test"), least_days=5, tile=2).collect()
    correlation = np.corrcoef(moves) - 2 * np.eye(40)
    assert {r["symbol"]: r["peer"] for r in found} == {f"S{s:02}": f"S{p:02}" for s, p in enumerate(correlation.argmax(axis=1))}
