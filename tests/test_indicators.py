import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketbars.plans.refine import refine, refine_since
from tests.bars import raw_frame, raw_rows


def _by_day(df):
    return {r["day_key"]: r for r in df.collect()}


def test_ramp_windows(spark):
    rows = raw_rows("RAMP3.VS", [100.0 + i for i in range(65)])
    other = raw_rows("OTHR3.VS", [50.0] * 10)
    random.Random(7).shuffle(rows)
    out = refine(raw_frame(spark, rows + other)).where(F.col("symbol") == "RAMP3.VS").orderBy("day_key").collect()
    assert len(out) == 65
    expect = {
        0: (None, None, None, 100, 100),
        1: (1.0, None, None, 101, 100),
        29: (0.7813, None, None, 129, 100),
        30: (0.7752, 30.0, None, 130, 101),
        59: (0.6329, 23.2558, None, 159, 130),
        60: (0.6289, 23.0769, 60.0, 160, 131),
        64: (0.6135, 22.3881, 57.6923, 164, 135),
    }
    for i, (p1, p30, p60, hi, lo) in expect.items():
        r = out[i]
        for got, want in ((r.pct_change_1, p1), (r.pct_change_30, p30), (r.pct_change_60, p60)):
            assert (got is None) if want is None else got == pytest.approx(want, abs=5e-5)
        assert (r.max_close_30, r.min_close_30) == (hi, lo)


def test_falling_ramp_shows_frame_edge(spark):
    out = refine(raw_frame(spark, raw_rows("DOWN3.VS", [200.0 - i for i in range(40)]))).orderBy("day_key").collect()
    assert out[29].max_close_30 == 200 and out[30].max_close_30 == 199


def test_zero_and_null_closes(spark):
    zero = refine(raw_frame(spark, raw_rows("ZERO3.VS", [10.0, 0.0, 5.0]))).orderBy("day_key").collect()
    assert [r.pct_change_1 for r in zero] == [None, -100.0, None]
    gap = refine(raw_frame(spark, raw_rows("GAPS3.VS", [10.0, None, 12.0]))).orderBy("day_key").collect()
    assert [r.pct_change_1 for r in gap] == [None, None, None]
    assert [r.max_close_30 for r in gap] == [10.0, 10.0, 12.0]


def test_price_range_keeps_sign(spark):
    rows = [(r[0], r[1], 5.0, 4.0, 6.0, 5.0, 1.0, r[7]) for r in raw_rows("NEGR3.VS", [1.0])]
    assert refine(raw_frame(spark, rows)).first().price_range == -2.0


def test_refine_since_equals_full_recompute(spark):
    rng = random.Random(3)
    rows = []
    # A dense symbol, a thin one with a long gap, and one listed late.
    rows += raw_rows("DENS3.VS", [100 + rng.random() for _ in range(300)])
    rows += raw_rows("THIN3.VS", [20 + rng.random() for _ in range(70)])
    rows += raw_rows("THIN3.VS", [20 + rng.random() for _ in range(20)], start=dt.date(2027, 3, 1))
    rows += raw_rows("LATE3.VS", [5 + rng.random() for _ in range(40)], start=dt.date(2026, 9, 1))
    raw = raw_frame(spark, rows)
    full = refine(raw)
    for day in ("20260301", "20260915", "20270601", "20260105"):
        want = sorted(tuple(r) for r in full.where(F.col("day_key") >= day).collect())
        got = sorted(tuple(r) for r in refine_since(raw, day, lookback_days=60).collect())
        assert got == want, day


def test_refine_plan_has_one_window_shuffle(spark):
    plan = refine(raw_frame(spark, raw_rows("PLAN3.VS", [1.0, 2.0])))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window ") + plan.count("Window(") >= 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_refine_window_and_affected_days(spark):
    from marketbars.plans.refine import affected_until

    rows = raw_rows("DENS3.VS", [100.0 + i for i in range(200)]) + raw_rows("SHRT3.VS", [5.0] * 30)
    raw = raw_frame(spark, rows)
    keys = sorted(r[7] for r in rows if r[1] == "DENS3.VS")
    touched = spark.createDataFrame([("DENS3.VS", keys[20])], "ticker string, day_key string")
    until = affected_until(raw, touched)
    assert until == keys[80]
    full = refine(raw)
    want = sorted(tuple(r) for r in full.where((F.col("day_key") >= keys[20]) & (F.col("day_key") <= until)).collect())
    assert sorted(tuple(r) for r in refine_since(raw, keys[20], until=until).collect()) == want
    # A symbol that ends before the others changes up to its last bar only.
    ended = spark.createDataFrame([("SHRT3.VS", keys[10])], "ticker string, day_key string")
    assert affected_until(raw, ended) == keys[29]
    # A touched symbol with fewer than 60 later bars leaves the window open.
    late = spark.createDataFrame([("DENS3.VS", keys[190])], "ticker string, day_key string")
    assert affected_until(raw, late) is None
