"""Reference SQL (DuckDB dialect) for the step runners, over the source tables
registered as views under their own names."""

from __future__ import annotations

from marketbars.plans.reports_sql import BARS, EMPTY_ROW, RAW_BARS_CTE, RAW_BARS_SQL, REFINED_BARS_SQL
from marketbars.plans.storage_sql import DAILY_INGEST_SQL


def _m(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


QUOTE_SCAN_SQL = "SELECT * FROM quote_feed"
DROP_EMPTY_BARS_SQL = f"SELECT * FROM quote_feed WHERE NOT ({EMPTY_ROW})"
CAST_MEASURES_SQL = f"""SELECT date, ticker, {_m('open')}, {_m('high')}, {_m('low')}, {_m('close')},
       {_m('adj_close')}, {_m('volume')}, fetched_at, source_file FROM quote_feed"""
DROP_ADJUSTED_CLOSE_SQL = f"""SELECT date, ticker, open, high, low, close, volume, fetched_at, source_file
FROM quote_feed WHERE NOT ({EMPTY_ROW})"""
DAY_PARTITION_KEY_SQL = "SELECT *, strftime(date, '%Y%m%d') AS day_key FROM quote_feed"

_RENAMED = f"""WITH {RAW_BARS_CTE}, renamed AS (
  SELECT date AS bar_ts, ticker AS symbol, open AS open_price, high AS high_price, low AS low_price,
         close AS close_price, volume AS traded_volume, day_key FROM raw_bars
)"""
RENAME_COLUMNS_SQL = f"{_RENAMED} SELECT * FROM renamed"
DAY_ORDER_KEY_SQL = f"{_RENAMED} SELECT *, strftime(bar_ts, '%Y%m%d') AS order_key FROM renamed"
PRICE_RANGE_SQL = f"{_RENAMED} SELECT *, high_price - low_price AS price_range FROM renamed"


def _indicator_sql(column: str) -> str:
    return f"{BARS} SELECT symbol, day_key, close_price, {column} FROM refined_bars"


PCT_CHANGE_1_SQL = _indicator_sql("pct_change_1")
PCT_CHANGE_30_SQL = _indicator_sql("pct_change_30")
PCT_CHANGE_60_SQL = _indicator_sql("pct_change_60")
MAX_CLOSE_30_SQL = _indicator_sql("max_close_30")
MIN_CLOSE_30_SQL = _indicator_sql("min_close_30")

INGEST_SQL = DAILY_INGEST_SQL
REFINE_SQL = REFINED_BARS_SQL
RAW_SINK_SQL = RAW_BARS_SQL
RAW_TABLE_SQL = RAW_BARS_SQL
CATALOG_SCAN_SQL = RAW_BARS_SQL
PARTITION_RECOVERY_SQL = RAW_BARS_SQL
REFINED_SINK_SQL = REFINED_BARS_SQL
REFINED_TABLE_SQL = REFINED_BARS_SQL
