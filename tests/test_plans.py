"""Plan shapes the jobs rely on to scale: map-side reduction before shuffles,
one shuffle per stage, partial top-k, checked broadcasts, no Python evaluation."""

import re

import pytest

from marketbars.operators.market import daily_volume_leaders
from marketbars.operators.universe import in_universe
from marketbars.plans import audits, reports
from marketbars.plans.ingest import load_raw_bars
from marketbars.plans.refine import refine
from marketbars.sources.readers import read_feed, read_watchlist


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_reduces_before_its_only_shuffle(spark, data_root):
    plan = _plan(load_raw_bars(read_feed(spark, f"{data_root}/sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan


def test_refined_bars_take_two_shuffles(spark, data_root):
    plan = _plan(refine(load_raw_bars(read_feed(spark, f"{data_root}/sf0.001"))))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Window" in plan


def test_daily_leaders_cut_groups_before_the_shuffle(spark, data_root):
    plan = _plan(daily_volume_leaders(reports.refined_bars(spark, f"{data_root}/sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_symbol_list_is_broadcast(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = _plan(in_universe(read_feed(spark, d), read_watchlist(spark, d)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize(
    "job",
    [getattr(reports, n) for n in dir(reports) if n.startswith("run_") and n != "run_mean_volume_ranking"]
    + [getattr(audits, n) for n in dir(audits) if n.startswith("run_")],
)
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    ("job", "scans"), [(audits.run_quality_rule_counts, 1), (audits.run_symbol_coverage, 2), (audits.run_bar_gaps, 2)]
)
def test_number_of_feed_scans(spark, data_root, job, scans):
    assert _optimized(job(spark, f"{data_root}/sf0.001")).count("Relation [") == scans


@pytest.mark.parametrize("job", [reports.run_day_filter, reports.run_day_range_filter])
def test_later_days_are_cut_below_window_and_deduplication(spark, data_root, job):
    lines = _optimized(job(spark, f"{data_root}/sf0.001")).splitlines()
    cut = next(i for i, line in enumerate(lines) if "Filter" in line and re.search(r"date#\d+ < 2026-01-", line))
    assert any("Window [" in line for line in lines[:cut])
    assert any("Aggregate" in line and "max(" in line for line in lines[:cut])


def test_latest_day_is_cut_below_the_deduplication(spark, data_root):
    lines = _optimized(reports.run_latest_session(spark, f"{data_root}/sf0.001")).splitlines()
    kinds = [line.strip(" :+-").split(" ")[0] for line in lines]
    assert kinds.index("Aggregate") < kinds.index("Join")
