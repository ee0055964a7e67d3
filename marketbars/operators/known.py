"""Refined bars as they could be known shortly after each trading day.

A window sees one version of every earlier bar, but here each day looks back on the
versions of its own time. So a symbol's versions are replayed in the order in which they
were fetched. Before that, every task keeps the last version of a bar for each day on which
it was fetched, so even a symbol that is polled all day has a few rows a day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import day_of
from marketbars.operators.cleaning import cast_measures, drop_adjusted_close, drop_empty_bars, latest_version
from marketbars.operators.indicators import CHANGE_LAGS, EXTREME_FRAME, RENAMES, price_range, standardize
from marketbars.schema import REFINED_BARS, names

INDICATORS = [*(f"pct_change_{k}" for k in CHANGE_LAGS), f"max_close_{EXTREME_FRAME}", f"min_close_{EXTREME_FRAME}"]


def _indicators(closes: np.ndarray) -> list[float]:
    """The indicators of the last of these closes, NaN where there is none."""
    now, found = closes[-1], []
    for lag in CHANGE_LAGS:
        before = closes[-1 - lag] if len(closes) > lag else np.nan
        found.append((now - before) / before * 100 if before else np.nan)
    recent = closes[-EXTREME_FRAME:]
    recent = recent[~np.isnan(recent)]
    return [*found, recent.max(), recent.min()] if len(recent) else [*found, np.nan, np.nan]


def _replayed(frame: pd.DataFrame, max_lag_days: int) -> pd.DataFrame:
    """A symbol's bars, each with the indicators that its day's limit allows."""
    frame = frame.sort_values("fetch_number", kind="stable").reset_index(drop=True)
    days, place = np.unique(frame["day_number"], return_inverse=True)
    fetched, close = frame["fetch_number"].to_numpy(), frame["close"].to_numpy(np.float64)
    version = np.full(len(days), -1)  # the row known for each day so far
    rows, values, at = [], [], 0
    for number, day in enumerate(days):
        while at < len(frame) and fetched[at] <= day + max_lag_days:
            version[place[at]] = at
            at += 1
        if version[number] >= 0:
            known = version[: number + 1]
            known = known[known >= 0][-1 - max(CHANGE_LAGS) :]
            rows.append(known[-1])
            values.append(_indicators(close[known]))
    columns = pd.DataFrame(values, columns=INDICATORS, dtype="float64")
    return pd.concat([frame.loc[rows, [*RENAMES]].reset_index(drop=True), columns], axis=1)


def refined_as_known(feed: DataFrame, max_lag_days: int = 4) -> DataFrame:
    """For each trading day, the refined bars that rows fetched up to `max_lag_days` later give.

    Later corrections are not seen, a bar delivered after its own day's limit gives no row,
    and an earlier bar not yet delivered takes no place in the lookback.
    """
    rows = feed.transform(cast_measures).transform(drop_empty_bars).transform(drop_adjusted_close)
    numbered = rows.withColumns(
        {"day_number": F.unix_date(day_of("date")), "fetch_number": F.unix_date(day_of("fetched_at"))}
    )
    # Sorted by day first, rows of one landed file stay together and take less room on their way.
    versions = latest_version(numbered, ("day_number", "fetch_number", "ticker"), ("fetched_at", "source_file"))
    versions = versions.drop("fetched_at", "source_file")
    kinds = {f.name: f.dataType.simpleString() for f in versions.schema.fields}
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in RENAMES), *(f"{c} double" for c in INDICATORS)])
    bars = versions.groupBy("ticker").applyInPandas(lambda frame: _replayed(frame, max_lag_days), schema)
    made = {"price_range": price_range(), "day_key": F.date_format(day_of("bar_ts"), "yyyyMMdd")}
    return standardize(bars).withColumns(made).select(*names(REFINED_BARS))
