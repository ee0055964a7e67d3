"""Reference SQL (DuckDB dialect) stating what the runners of `studies` return."""

from __future__ import annotations

from marketbars.plans.reports_sql import EMPTY_ROW, RAW_BARS_CTE, REFINED_BARS_CTE
from marketbars.plans.research_sql import TRUSTED_REFINED_SQL

ADJUSTED_REFINED_SQL = f"""WITH {RAW_BARS_CTE},
adjusted_closes AS (
  SELECT ticker, strftime(date, '%Y%m%d') AS day_key,
         arg_max({{'v': CASE WHEN NOT isnan(adj_close) THEN adj_close END}}, (fetched_at, source_file, date)).v AS adj_close
  FROM quote_feed WHERE NOT ({EMPTY_ROW}) GROUP BY ALL),
own AS (SELECT *, adj_close / nullif(close, 0) AS own FROM raw_bars JOIN adjusted_closes USING (ticker, day_key)),
factors AS (
  SELECT *, coalesce(last_value(own IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     first_value(own IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 1) AS adjust_factor
  FROM own WINDOW w AS (PARTITION BY ticker ORDER BY day_key)),
refined AS (
  WITH raw_bars AS (
    SELECT date, ticker, open * adjust_factor AS open, high * adjust_factor AS high, low * adjust_factor AS low,
           coalesce(adj_close, close * adjust_factor) AS close, volume, day_key FROM factors),
  {REFINED_BARS_CTE} SELECT * FROM refined_bars)
SELECT r.*, adjust_factor FROM refined r JOIN factors f ON r.symbol = f.ticker AND r.day_key = f.day_key"""

CONTINUOUS_REFINED_SQL = f"""WITH RECURSIVE trusted AS MATERIALIZED ({TRUSTED_REFINED_SQL}),
days AS (SELECT day_key, row_number() OVER (ORDER BY day_key) AS n FROM (SELECT DISTINCT day_key FROM trusted)),
spans AS (
  SELECT symbol, min(n) AS first_n, max(n) AS last_n, arg_min(close_price, n) FILTER (close_price IS NOT NULL) AS first_close,
         arg_max(close_price, n) FILTER (close_price IS NOT NULL) AS last_close
  FROM trusted JOIN days USING (day_key) GROUP BY symbol),
pairs AS (
  SELECT a.symbol, b.symbol AS next_symbol, abs(b.first_close - a.last_close) / a.last_close AS gap
  FROM spans a JOIN spans b ON b.first_n BETWEEN a.last_n + 1 AND a.last_n + 10),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY gap, next_symbol) AS a,
         row_number() OVER (PARTITION BY next_symbol ORDER BY gap, symbol) AS b FROM pairs WHERE gap <= 0.1),
links AS (SELECT symbol, next_symbol FROM ranked WHERE a = 1 AND b = 1),
chains AS (
  SELECT symbol, symbol AS series_symbol FROM spans WHERE symbol NOT IN (SELECT symbol FROM links)
  UNION ALL SELECT l.symbol, series_symbol FROM links l JOIN chains c ON l.next_symbol = c.symbol),
refined AS (
  WITH raw_bars AS (
    SELECT bar_ts AS date, series_symbol AS ticker, open_price AS open, high_price AS high, low_price AS low,
           close_price AS close, traded_volume AS volume, day_key FROM trusted JOIN chains USING (symbol)),
  {REFINED_BARS_CTE} SELECT * FROM refined_bars)
SELECT r.* EXCLUDE (symbol), c.symbol, c.series_symbol
FROM refined r JOIN chains c ON r.symbol = c.series_symbol JOIN trusted t ON t.symbol = c.symbol AND t.day_key = r.day_key"""

CLOSEST_PEER_SQL = f"""WITH trusted AS MATERIALIZED ({TRUSTED_REFINED_SQL}),
changes AS (
  SELECT symbol, left(day_key, 4)::INT AS year, day_key, pct_change_1 AS change FROM trusted WHERE pct_change_1 IS NOT NULL),
pairs AS (
  SELECT a.symbol, a.year, b.symbol AS peer, count(*) AS n_days, corr(a.change, b.change) AS correlation
  FROM changes a JOIN changes b ON a.day_key = b.day_key AND a.symbol <> b.symbol GROUP BY ALL
  HAVING count(*) >= 120 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY symbol, year ORDER BY correlation DESC, peer DESC) = 1"""

WITHDRAW_DELIVERY_SQL = f"""WITH kept AS (SELECT * FROM quote_feed WHERE CAST(fetched_at AS DATE) IS DISTINCT FROM DATE '2026-01-05'),
refined AS (WITH quote_feed AS (SELECT * FROM kept), {RAW_BARS_CTE}, {REFINED_BARS_CTE} SELECT * FROM refined_bars)
SELECT * FROM refined"""
