"""Column expressions shared by the operators; all JVM-side built-ins."""

from marketbars.functions.columns import (
    all_missing,
    any_missing,
    correlation,
    day_key,
    day_key_int,
    day_of,
    is_missing,
    nan_to_null,
    pct_change,
    varies,
    weekday_number,
)

__all__ = [
    "all_missing",
    "any_missing",
    "correlation",
    "day_key",
    "day_key_int",
    "day_of",
    "is_missing",
    "nan_to_null",
    "pct_change",
    "varies",
    "weekday_number",
]
