"""Wide vendor download frames to long bars.

A download frame has one row per date and a column `<measure>__<code>` per
symbol and measure, e.g. `close__abcd3_vs` for `ABCD3.VS`. The column names are
schema metadata, read on the driver; the rows are reshaped by one `stack`
generator per row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.schema import VENDOR_MEASURES


def symbol_of_code(code: str) -> str:
    """`abcd3_vs` -> `ABCD3.VS`: upper case, the last `_` made a dot."""
    head, sep, tail = code.rpartition("_")
    return f"{head}.{tail}".upper() if sep else code.upper()


def grid_symbols(columns: Sequence[str], sep: str = "__") -> dict[str, str]:
    """Symbol codes named by the measure columns, in first-seen order -> symbol."""
    codes: dict[str, str] = {}
    for name in columns:
        measure, found, code = name.partition(sep)
        if found and measure in VENDOR_MEASURES and code:
            codes.setdefault(code, symbol_of_code(code))
    return codes


def unpivot_quotes(
    wide: DataFrame,
    id_cols: Sequence[str] = ("run_id", "date"),
    sep: str = "__",
    measures: Sequence[str] = VENDOR_MEASURES,
) -> DataFrame:
    """One row per (input row, symbol), empty cells kept (NaN stays NaN).

    A measure column absent for a symbol is filled with a typed NULL.
    """
    codes = grid_symbols(wide.columns, sep)
    present = set(wide.columns)

    def measure(m: str, code: str):
        name = f"{m}{sep}{code}"
        return (F.col(f"`{name}`") if name in present else F.lit(None)).cast("double")

    cells = [arg for code, symbol in codes.items() for arg in (F.lit(symbol), *[measure(m, code) for m in measures])]
    keep = [c for c in id_cols if c in present]
    return wide.select(*keep, F.stack(F.lit(len(codes)), *cells).alias("ticker", *measures))
