import pytest
from pyspark.sql import functions as F

from marketbars.operators.sessions import between_days
from marketbars.plans.refine import refine, refine_since
from marketbars.plans.storage import LAYOUTS, compact_table, store_raw_bars, store_refined_bars
from marketbars.schema import REFINED_BARS, names
from marketbars.session import Workspace
from marketbars.sources.catalog import read_table
from tests.bars import raw_frame, raw_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_is_idempotent_and_leaves_other_days(spark):
    ws = Workspace(spark, "test-replace")
    raw = raw_frame(spark, raw_rows("ABCD3.VS", [1.0, 2.0, 3.0]) + raw_rows("WXYZ3.VS", [5.0, 6.0]))
    name = store_raw_bars(spark, raw, ws)
    once = _rows(read_table(spark, name))
    store_raw_bars(spark, raw, ws)
    assert _rows(read_table(spark, name)) == once
    # Rewriting one day (a corrected bar) replaces that day and keeps the others.
    day = raw.agg(F.min("day_key")).first()[0]
    fixed = raw.where(F.col("day_key") == day).withColumn("close", F.lit(9.0))
    store_raw_bars(spark, fixed, ws)
    after = read_table(spark, name)
    assert after.count() == len(once)
    assert {r.close for r in after.where(F.col("day_key") == day).collect()} == {9.0}
    assert _rows(after.where(F.col("day_key") != day)) == [r for r in once if r[7] != day]


def test_range_filter_prunes_partitions(spark):
    ws = Workspace(spark, "test-prune")
    name = store_raw_bars(spark, raw_frame(spark, raw_rows("ABCD3.VS", [1.0] * 10)), ws)
    plan = between_days(read_table(spark, name), 20260101, 20260106)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day_key" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_incremental_write_replaces_only_later_days(spark):
    ws = Workspace(spark, "test-incremental")
    first = raw_rows("ABCD3.VS", [10.0 + i for i in range(80)])
    raw_name = store_raw_bars(spark, raw_frame(spark, first), ws)
    refined_name = store_refined_bars(spark, refine(read_table(spark, raw_name)), ws, partition_by=("day_key",))
    before = read_table(spark, refined_name).select(*names(REFINED_BARS))
    cut = sorted(r[7] for r in first)[70]
    early = _rows(before.where(F.col("day_key") < cut))
    # A late correction of day `cut` arrives: recompute from that day only.
    corrected = [r[:5] + (99.0,) + r[6:] if r[7] == cut else r for r in first]
    store_raw_bars(spark, raw_frame(spark, [r for r in corrected if r[7] == cut]), ws)
    store_refined_bars(spark, refine_since(read_table(spark, raw_name), cut), ws, partition_by=("day_key",))
    after = read_table(spark, refined_name).select(*names(REFINED_BARS))
    assert _rows(after.where(F.col("day_key") < cut)) == early
    assert _rows(after) == _rows(refine(raw_frame(spark, corrected)))


def test_compaction_keeps_rows_and_leaves_served_files(spark):
    ws = Workspace(spark, "test-compact")
    refined = refine(raw_frame(spark, raw_rows("ABCD3.VS", [1.0, 2.0, 3.0])))
    source, view = store_refined_bars(spark, refined, ws), ws.table("current")
    columns = names(REFINED_BARS)
    first = compact_table(spark, source, view)
    served = set(spark.table(first).inputFiles())
    second = compact_table(spark, source, view)
    assert first != second and set(spark.table(first).inputFiles()) == served
    assert _rows(read_table(spark, view).select(*columns)) == _rows(refined.select(*columns))


@pytest.mark.parametrize("layout", LAYOUTS.values())
def test_rerun_drops_symbols_gone_from_a_day(spark, layout):
    ws = Workspace(spark, "test-layout")
    both = raw_rows("ABCD3.VS", [1.0, 2.0]) + raw_rows("WXYZ3.VS", [5.0, 6.0, 7.0])
    name = store_refined_bars(spark, refine(raw_frame(spark, both)), ws, layout)
    store_refined_bars(spark, refine(raw_frame(spark, raw_rows("ABCD3.VS", [1.0, 2.0]))), ws, layout)
    found = [(r["symbol"], r["day_key"]) for r in read_table(spark, name).orderBy("day_key").collect()]
    assert found == [("ABCD3.VS", "20260105"), ("ABCD3.VS", "20260106"), ("WXYZ3.VS", "20260107")]


def test_refresh_leaves_files_of_earlier_days(spark):
    ws = Workspace(spark, "test-since")
    raw = raw_frame(spark, raw_rows("ABCD3.VS", [10.0 + i for i in range(9)]))
    name = store_refined_bars(spark, refine(raw), ws)
    files = lambda where: set(read_table(spark, name).where(where).inputFiles())
    early, late = files("day_key < '20260112'"), files("day_key >= '20260112'")
    store_refined_bars(spark, refine_since(raw, "20260112"), ws)
    assert files("day_key < '20260112'") == early and not files("day_key >= '20260112'") & late
    assert _rows(read_table(spark, name).select(*names(REFINED_BARS))) == _rows(refine(raw))


def test_incremental_read_is_partition_pruned(spark):
    ws = Workspace(spark, "test-prune-since")
    name = store_raw_bars(spark, raw_frame(spark, raw_rows("ABCD3.VS", [1.0] * 10)), ws)
    plan = refine_since(read_table(spark, name), "20260110")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day_key" in plan
    assert "(day_key" in plan and ">= 20260110" in plan
