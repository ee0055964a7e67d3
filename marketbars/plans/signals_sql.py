"""Reference SQL (DuckDB dialect) stating what the runners of `signals` return."""

from __future__ import annotations

from marketbars.plans.audits_sql import QUARANTINE_BAD_ROWS_SQL
from marketbars.plans.reports_sql import REFINED_BARS_SQL
from marketbars.plans.research_sql import TRUSTED_REFINED_SQL

LISTING_PERFORMANCE_SQL = f"""WITH checked AS ({QUARANTINE_BAD_ROWS_SQL}),
quotes AS (
  SELECT *, strftime(date, '%Y%m%d') AS day FROM checked WHERE NOT quarantined AND close IS NOT NULL AND NOT isnan(close)),
entries AS (SELECT DISTINCT ticker, list_name, added_at FROM watchlist),
known AS (
  SELECT ticker, list_name, added_at,
         arg_max(q.day, (q.day, fetched_at, source_file, date)) FILTER (fetched_at <= added_at) AS listing_day,
         arg_max(q.close, (q.day, fetched_at, source_file, date)) FILTER (fetched_at <= added_at) AS listing_close,
         arg_max(q.day, (q.day, fetched_at, source_file, date)) AS last_day,
         arg_max(q.close, (q.day, fetched_at, source_file, date)) AS last_close
  FROM entries LEFT JOIN quotes q USING (ticker) GROUP BY ALL)
SELECT *, (last_close - listing_close) / listing_close * 100 AS change_pct FROM known"""

BROKEN_RALLIES_SQL = f"""WITH trusted AS ({TRUSTED_REFINED_SQL}),
bars AS (
  SELECT *, row_number() OVER w AS n, lag(low_price) OVER w AS low_before, coalesce(pct_change_1 > 0, false) AS rising
  FROM trusted WINDOW w AS (PARTITION BY symbol ORDER BY day_key)),
based AS (
  SELECT *, max(CASE WHEN NOT rising THEN n END) OVER (PARTITION BY symbol ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS base
  FROM bars)
SELECT x.symbol, x.day_key, s.day_key AS rally_start, x.n - 1 - x.base AS rises,
       (e.close_price - b.close_price) / b.close_price * 100 AS rally_pct,
       CASE WHEN x.low_before <> 0 THEN (x.open_price - x.low_before) / x.low_before * 100 END AS gap_pct
FROM based x JOIN bars b ON b.symbol = x.symbol AND b.n = x.base JOIN bars s ON s.symbol = x.symbol AND s.n = x.base + 1
     JOIN bars e ON e.symbol = x.symbol AND e.n = x.n - 1
WHERE x.open_price < x.low_before AND x.n - 1 - x.base >= 3"""

VOLUME_PERCENTILE_SQL = f"""WITH refined AS ({REFINED_BARS_SQL}),
bars AS (SELECT symbol, day_key, traded_volume, left(day_key, 4)::INT * 12 + day_key[5:6]::INT AS m FROM refined WHERE traded_volume IS NOT NULL),
counted AS (
  SELECT b.symbol, b.day_key, b.traded_volume, count(p.m) AS n_past,
         count(*) FILTER (p.traded_volume < b.traded_volume) + count(*) FILTER (p.traded_volume = b.traded_volume) / 2 AS below
  FROM bars b LEFT JOIN bars p ON p.symbol = b.symbol AND p.m BETWEEN b.m - 12 AND b.m - 1 GROUP BY ALL)
SELECT symbol, day_key, traded_volume, n_past, CASE WHEN n_past > 0 THEN 100 * below / n_past END AS percentile FROM counted"""

SILENT_SYMBOLS_SQL = """WITH heard AS (
  SELECT ticker, strftime(date, '%Y%m%d') AS day_key, min(fetched_at) AS heard_at FROM quote_feed
  WHERE isodow(date) < 6 AND list_bool_or([x IS NOT NULL AND NOT isnan(x) FOR x IN [open, high, low, close, adj_close, volume]])
  GROUP BY ALL),
days AS (SELECT day_key, min(heard_at) AS landed_at FROM heard GROUP BY day_key),
due AS (
  SELECT d.day_key, list_sort(list(l.landed_at))[5] AS due_at FROM days d JOIN days l ON l.day_key > d.day_key GROUP BY d.day_key),
spans AS (
  SELECT h.ticker, h.day_key AS last_day, greatest(due_at, h.heard_at) AS alert_at,
         (SELECT min(l.heard_at) FROM heard l WHERE l.ticker = h.ticker AND l.day_key > h.day_key) AS resumed_at
  FROM heard h JOIN due USING (day_key) WHERE due_at IS NOT NULL)
SELECT * FROM spans WHERE resumed_at IS NULL OR resumed_at > alert_at"""
