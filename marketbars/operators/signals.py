"""Signals from refined bars: risk, changes of risk, broken rallies and unusual volume.

A symbol has at most one bar for each session, so what is gathered for one symbol is
bounded by the calendar.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import pct_change

# Weight of the variance so far in the next one.
DECAY = 0.94
# Standard deviations below the mean that one change in twenty exceeds.
ONE_IN_TWENTY = 1.645

# Bars that tell a symbol's usual move, and the largest multiple of it that counts.
USUAL_BARS, LARGEST_MOVE = 60, 3.0
# How far from the usual move a bar may lie before it adds to a sum, and the sum that makes a shift.
SLACK, SHIFT = 0.25, 10.0


def _changes(refined: DataFrame) -> DataFrame:
    return refined.where("pct_change_1 is not null").select("symbol", "day_key", "pct_change_1")


def _forecast(bars: pd.DataFrame) -> pd.DataFrame:
    """One symbol's forecasts: the variance after each bar is that before it and the bar's squared change."""
    bars = bars.sort_values("day_key", ignore_index=True)
    variances = []
    for change in bars["pct_change_1"]:
        variances.append(DECAY * variances[-1] + (1 - DECAY) * change * change if variances else change * change)
    bars["forecast_volatility"] = [math.sqrt(x) for x in variances]
    return bars


def risk_forecast(refined: DataFrame) -> DataFrame:
    """Per bar with a change, the volatility and loss limit for the symbol's next one.

    The variance weighs changes less the older they are. `breach` tells whether the next
    change was a loss beyond the limit; on a symbol's last bar it and `next_change` are NULL.
    """
    schema = "symbol string, day_key string, pct_change_1 double, forecast_volatility double"
    bars = _changes(refined).groupBy("symbol").applyInPandas(_forecast, schema)
    following = F.lead("pct_change_1").over(Window.partitionBy("symbol").orderBy("day_key"))
    limited = bars.withColumns({"loss_limit": ONE_IN_TWENTY * F.col("forecast_volatility"), "next_change": following})
    breach = (F.col("next_change") < -F.col("loss_limit")).alias("breach")
    return limited.select("symbol", "day_key", "forecast_volatility", "loss_limit", "next_change", breach)


def breach_shares(forecasts: DataFrame) -> DataFrame:
    """Per symbol, the share of forecasts whose next change broke the limit; about 0.05 if they are right."""
    return forecasts.groupBy("symbol").agg(
        F.count("breach").alias("n_forecasts"), F.avg(F.col("breach").cast("int")).alias("breach_share")
    )


def _shifts(bars: pd.DataFrame) -> pd.DataFrame:
    """One symbol's shifts. Two sums grow while moves are larger or smaller than usual."""
    bars = bars.sort_values("day_key", ignore_index=True)
    moves, days, found, start = bars["pct_change_1"].abs().tolist(), bars["day_key"], [], 0
    while start + USUAL_BARS < len(moves):
        usual, up, down = sum(moves[start : start + USUAL_BARS]) / USUAL_BARS, 0.0, 0.0
        for at in range(start + USUAL_BARS, len(moves)):
            if usual:
                size = min(moves[at] / usual, LARGEST_MOVE)
            else:
                size = LARGEST_MOVE if moves[at] else 1.0
            up, down = max(0.0, up + size - 1 - SLACK), max(0.0, down + 1 - SLACK - size)
            if max(up, down) >= SHIFT:
                found.append((bars["symbol"][0], days[at], "up" if up >= SHIFT else "down", usual))
                break
        start = at + 1
    return pd.DataFrame(found, columns=["symbol", "day_key", "direction", "usual_move"])


def volatility_shifts(refined: DataFrame) -> DataFrame:
    """The bars at which a symbol's daily moves had turned lastingly larger (`up`) or smaller (`down`).

    Moves are compared with the mean of the symbol's first bars, and after a shift with that
    of the bars that follow it.
    """
    schema = "symbol string, day_key string, direction string, usual_move double"
    return _changes(refined).groupBy("symbol").applyInPandas(_shifts, schema)


def broken_rallies(refined: DataFrame, least_rises: int = 3) -> DataFrame:
    """Bars that open below the previous bar's low, right after at least `least_rises` rising bars."""
    bars = Window.partitionBy("symbol").orderBy("day_key")
    rises = F.coalesce(F.col("pct_change_1") > 0, F.lit(False))
    numbered = refined.select(
        "symbol",
        "day_key",
        "open_price",
        "close_price",
        rises.alias("_rises"),
        F.row_number().over(bars).alias("_n"),
        F.lead("day_key").over(bars).alias("_next_day"),
        F.lag("low_price").over(bars).alias("_low"),
        F.lag("close_price").over(bars).alias("_close"),
    )
    # The last bar before this one that did not rise: the rally starts right after it.
    base = F.max(F.when(~F.col("_rises"), F.struct("_n", "close_price", "_next_day"))).over(bars.rowsBetween(Window.unboundedPreceding, -1))
    length = (F.col("_n") - 1 - F.col("_base._n")).cast("long")
    return (
        numbered.withColumn("_base", base)
        .where((F.col("open_price") < F.col("_low")) & (length >= least_rises))
        .select(
            "symbol",
            "day_key",
            F.col("_base._next_day").alias("rally_start"),
            length.alias("rises"),
            pct_change("_close", "_base.close_price").alias("rally_pct"),
            pct_change("open_price", "_low").alias("gap_pct"),
        )
    )


def volume_percentile(refined: DataFrame, months: int = 12) -> DataFrame:
    """Where each bar's volume stands among the symbol's volumes of the `months` before its month.

    Volumes are gathered once for each symbol and month, and the months before are put
    together from these, not from single bars. Equal volumes count half.
    """
    month = (F.substring("day_key", 1, 4).cast("int") * 12 + F.substring("day_key", 5, 2).cast("int")).alias("_month")
    bars = refined.where("traded_volume is not null").select("symbol", "day_key", "traded_volume", month)
    by_month = bars.groupBy("symbol", "_month").agg(
        F.collect_list("traded_volume").alias("_volumes"), F.collect_list(F.struct("day_key", "traded_volume")).alias("_bars")
    )
    before = Window.partitionBy("symbol").orderBy("_month").rangeBetween(-months, -1)
    past = by_month.withColumn("_past", F.flatten(F.collect_list("_volumes").over(before)))
    count = lambda test: F.expr(f"size(filter(_past, x -> x {test} traded_volume))")
    below, n_past = count("<") + count("=") / 2, F.size("_past").cast("long")
    return past.select("symbol", F.inline("_bars"), "_past").select(
        "symbol", "day_key", "traded_volume", n_past.alias("n_past"), F.try_divide(100 * below, n_past).alias("percentile")
    )
