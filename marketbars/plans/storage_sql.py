"""Reference SQL (DuckDB dialect) for the loading jobs, over the source tables
registered as views under their own names."""

from __future__ import annotations

from marketbars.plans.reports_sql import EMPTY_ROW


def _m(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# The wide frames reshaped to one row per (run, date, symbol), NaN kept.
GRID_LONG_CTE = """cells AS (
  UNPIVOT quote_grid ON COLUMNS(* EXCLUDE (run_id, date)) INTO NAME col VALUE val
), grid_long AS (
  SELECT run_id, date,
         regexp_replace(upper(split_part(col, '__', 2)), '_([^_]*)$', '.\\1') AS ticker,
         first(val) FILTER (WHERE split_part(col, '__', 1) = 'open') AS open,
         first(val) FILTER (WHERE split_part(col, '__', 1) = 'high') AS high,
         first(val) FILTER (WHERE split_part(col, '__', 1) = 'low') AS low,
         first(val) FILTER (WHERE split_part(col, '__', 1) = 'close') AS close,
         first(val) FILTER (WHERE split_part(col, '__', 1) = 'adj_close') AS adj_close,
         first(val) FILTER (WHERE split_part(col, '__', 1) = 'volume') AS volume
  FROM cells GROUP BY ALL
)"""

UNPIVOT_QUOTES_SQL = f"WITH {GRID_LONG_CTE} SELECT run_id, date, ticker, open, high, low, close, adj_close, volume FROM grid_long"


def _grid_bars_sql(newest_only: bool) -> str:
    dates = "AND date IN (SELECT DISTINCT date FROM quote_grid ORDER BY date DESC LIMIT 1)" if newest_only else ""
    return f"""WITH {GRID_LONG_CTE}
SELECT date, ticker, open, high, low, close, volume, day_key FROM (
  SELECT date, ticker, {_m('open')} AS open, {_m('high')} AS high, {_m('low')} AS low,
         {_m('close')} AS close, {_m('volume')} AS volume, strftime(date, '%Y%m%d') AS day_key,
         row_number() OVER (PARTITION BY ticker, strftime(date, '%Y%m%d') ORDER BY run_id DESC) AS rn
  FROM grid_long
  WHERE ticker IN (SELECT ticker FROM watchlist) AND NOT ({EMPTY_ROW}) {dates}
) WHERE rn = 1"""


DAILY_INGEST_SQL = _grid_bars_sql(newest_only=True)
BACKFILL_INGEST_SQL = _grid_bars_sql(newest_only=False)

UNIVERSE_FILTER_SQL = "SELECT * FROM quote_feed WHERE ticker IN (SELECT ticker FROM watchlist)"

ARRIVAL_LEDGER_SQL = """
SELECT DISTINCT 'refine_bars' AS job, 'manual-0001' AS run_id, source_file AS path,
       json_object('JobName', 'refine_bars', 'JobRunId', 'manual-0001', 'ProcessedFile', source_file)::VARCHAR
       AS receipt
FROM quote_feed"""

GRID_COMPLETENESS_SQL = f"""WITH {GRID_LONG_CTE}, flagged AS (
  SELECT run_id, date,
         ((open IS NULL OR isnan(open)) AND (high IS NULL OR isnan(high)) AND (low IS NULL OR isnan(low))
          AND (close IS NULL OR isnan(close)) AND (adj_close IS NULL OR isnan(adj_close))
          AND (volume IS NULL OR isnan(volume))) AS empty,
         ((open IS NULL OR isnan(open)) OR (high IS NULL OR isnan(high)) OR (low IS NULL OR isnan(low))
          OR (close IS NULL OR isnan(close)) OR (adj_close IS NULL OR isnan(adj_close))
          OR (volume IS NULL OR isnan(volume))) AS some_missing
  FROM grid_long
)
SELECT run_id, count(DISTINCT date) AS dates,
       CAST((SELECT count(DISTINCT ticker) FROM grid_long) AS INTEGER) AS symbols,
       count(*) FILTER (WHERE empty) AS missing_cells,
       count(*) FILTER (WHERE some_missing AND NOT empty) AS partial_cells
FROM flagged GROUP BY run_id"""

STREAM_LANDING_COUNTS_SQL = """
SELECT strftime(date, '%Y%m%d') AS day_key, count(*) AS rows_landed,
       count(DISTINCT source_file) AS files, count(DISTINCT ticker) AS tickers
FROM quote_feed GROUP BY ALL"""
