"""For each symbol and year, the symbol whose daily changes moved most closely with its own.

Symbols are divided into a few blocks, and a task compares two blocks, some symbols of each
at a time, by matrix products over the days of the year. Only each symbol's best partner
leaves a task. A series is sent once for each block, so what is sent grows with the number
of symbols, not with its square. The comparison is complete: among series without common
movement the closest one stands out so little that hashing similar series together would
miss it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import Workspace
from marketbars.sources.sinks import stored

# Blocks of a year's symbols; there are more only if a block would hold more than LARGEST.
BLOCKS = 8
# Symbols in a block at most, about: a task holds the series of two blocks, 2 KB for each symbol.
LARGEST = 40_000
# Symbols compared at once: a task holds a few matrices of this size squared.
TILE = 1000
_DAYS = 366
# A variance below this share of the mean square is rounding: the values are all equal.
_ROUNDING = 1e-10


def _matrices(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A row for each symbol: its changes less their mean (0 where there is none), and which days have one."""
    values, present = np.zeros((len(rows), _DAYS)), np.zeros((len(rows), _DAYS))
    for i, (days, changes) in enumerate(zip(rows["days"], rows["changes"])):
        values[i, days], present[i, days] = changes - np.mean(changes), 1
    return values, present


def _correlations(x, has_x, y, has_y, least_days: int) -> np.ndarray:
    """Correlation of every row of x with every row of y over common days; -inf if not comparable."""
    n, sum_x, sum_y = has_x @ has_y.T, x @ has_y.T, has_x @ y.T
    square_x, square_y = n * (x**2 @ has_y.T), n * (has_x @ (y**2).T)
    var_x, var_y = square_x - sum_x**2, square_y - sum_y**2
    comparable = (n >= least_days) & (var_x > _ROUNDING * square_x) & (var_y > _ROUNDING * square_y)
    spread = np.sqrt(np.where(comparable, var_x * var_y, 1))
    return np.where(comparable, (n * (x @ y.T) - sum_x * sum_y) / spread, -np.inf)


def _best(found: np.ndarray, rows: pd.DataFrame, mine, others: pd.DataFrame, theirs) -> pd.DataFrame:
    """Each row's best partner, with days and correlation worked out anew from the common days."""
    at = found.argmax(axis=1)
    (x, has_x), (y, has_y) = mine, (theirs[0][at], theirs[1][at])
    both = has_x * has_y
    n = np.maximum(both.sum(axis=1), 1)
    x, y = ((v - ((v * both).sum(axis=1) / n)[:, None]) * both for v in (x, y))
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = (x * y).sum(axis=1) / np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
    best = pd.DataFrame(
        {
            "symbol": rows["symbol"].to_numpy(),
            "year": rows["year"].to_numpy(),
            "peer": others["symbol"].to_numpy()[at],
            "n_days": n.astype(np.int64),
            "correlation": correlation,
        }
    )
    return best[np.isfinite(found.max(axis=1))]


def _compared(frame: pd.DataFrame, least_days: int, tile: int) -> pd.DataFrame:
    """Best partners between the two blocks of a frame, or within its only one."""
    blocks = [x for _, x in frame.groupby("block")]
    rows, others, best = blocks[0], blocks[-1], []
    for i in range(0, len(rows), tile):
        some, mine = rows[i : i + tile], _matrices(rows[i : i + tile])
        for j in range(0 if len(blocks) > 1 else i, len(others), tile):
            within = len(blocks) == 1 and i == j
            more, theirs = (some, mine) if within else (others[j : j + tile], _matrices(others[j : j + tile]))
            found = _correlations(*mine, *theirs, least_days)
            if within:
                np.fill_diagonal(found, -np.inf)
            else:
                best.append(_best(found.T, more, theirs, some, mine))
            best.append(_best(found, some, mine, more, theirs))
        # One partner for each symbol is kept, however many others it is compared with.
        best = [pd.concat(best).sort_values(["correlation", "peer"]).drop_duplicates("symbol", keep="last")]
    return best[0]


def closest_peers(refined: DataFrame, ws: Workspace, least_days: int = 120, block: int = LARGEST, tile: int = TILE) -> DataFrame:
    """Per symbol and year: peer, n_days (common days) and correlation of the daily changes.

    Symbols are comparable with changes on `least_days` common days on which neither's are
    all equal; one without a comparable symbol gives no row.
    """
    date = F.to_date("day_key", "yyyyMMdd")
    changes = refined.where("pct_change_1 is not null").select(
        "symbol", F.year(date).alias("year"), F.struct((F.dayofyear(date) - 1).cast("short").alias("day"), F.col("pct_change_1").alias("change")).alias("_day")
    )
    series = changes.groupBy("symbol", "year").agg(F.collect_list("_day").alias("_days")).where(F.size("_days") >= least_days)
    series = stored(series.select("symbol", "year", F.col("_days.day").alias("days"), F.col("_days.change").alias("changes")), ws, "series")
    largest = series.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    blocks = max(BLOCKS, -(-largest // block))
    own, other = F.col("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    copies = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")).withColumn("_other", other)
    pair = copies.withColumns({"_low": F.least(own, "_other"), "_high": F.greatest(own, "_other")}).drop("_other")
    found = pair.groupBy("year", "_low", "_high").applyInPandas(
        lambda frame: _compared(frame, least_days, tile), "symbol string, year int, peer string, n_days long, correlation double"
    )
    best = F.max(F.struct("correlation", "peer", "n_days")).alias("_best")
    return found.groupBy("symbol", "year").agg(best).select("symbol", "year", "_best.peer", "_best.n_days", "_best.correlation")
