"""Reference SQL (DuckDB dialect) stating what each research runner returns."""

from __future__ import annotations

from marketbars.plans.audits_sql import ARRIVAL_PATHS_SQL, QUARANTINE_BAD_ROWS_SQL
from marketbars.plans.reports_sql import RAW_BARS_CTE, REFINED_BARS_CTE
from marketbars.plans.storage_sql import BACKFILL_INGEST_SQL

# Later expressions read the names `quote_feed` and `raw_bars`, so each step renames its own.
_TRUSTED = f"""checked AS ({QUARANTINE_BAD_ROWS_SQL}),
sound AS (WITH quote_feed AS (SELECT * EXCLUDE (reasons, quarantined) FROM checked WHERE NOT quarantined),
          {RAW_BARS_CTE} SELECT * FROM raw_bars),
nearest AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
         first_value(close IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM sound WINDOW w AS (PARTITION BY ticker ORDER BY day_key)),
scaled AS (
  SELECT *, close IS NOT NULL AND (earlier IS NOT NULL OR later IS NOT NULL)
            AND (earlier IS NULL OR close > 10 * earlier) AND (later IS NULL OR close > 10 * later) AS scale_repaired
  FROM nearest),
repaired AS (
  SELECT date, ticker, CASE WHEN scale_repaired THEN open / 100 ELSE open END AS open,
         CASE WHEN scale_repaired THEN high / 100 ELSE high END AS high,
         CASE WHEN scale_repaired THEN low / 100 ELSE low END AS low,
         CASE WHEN scale_repaired THEN close / 100 ELSE close END AS close, volume, day_key
  FROM scaled),
trusted AS (
  WITH raw_bars AS (SELECT * FROM repaired), {REFINED_BARS_CTE}
  SELECT r.*, s.scale_repaired FROM refined_bars r JOIN scaled s ON r.symbol = s.ticker AND r.day_key = s.day_key)"""

TRUSTED_REFINED_SQL = f"WITH {_TRUSTED} SELECT * FROM trusted"

MARKET_BETA_SQL = f"""WITH {_TRUSTED},
market AS (SELECT day_key, avg(pct_change_1) AS m FROM trusted GROUP BY day_key),
days AS (SELECT symbol, pct_change_1 AS c, CASE WHEN pct_change_1 IS NOT NULL THEN m END AS m FROM trusted JOIN market USING (day_key))
SELECT symbol, count(c) AS n_days,
       CASE WHEN min(m) < max(m) THEN CASE WHEN min(c) < max(c) THEN covar_pop(c, m) / var_pop(m) ELSE 0.0 END END AS beta,
       CASE WHEN min(m) < max(m) AND min(c) < max(c) THEN corr(c, m) END AS market_correlation
FROM days GROUP BY symbol"""

WATCHLIST_INDEX_SQL = f"""WITH {_TRUSTED},
days AS (
  SELECT list_name, day_key, count(*) AS members, avg(pct_change_1) AS mean_change
  FROM trusted JOIN (SELECT DISTINCT list_name, ticker FROM watchlist) ON symbol = ticker
  WHERE pct_change_1 IS NOT NULL GROUP BY list_name, day_key)
SELECT *, 100 * product(1 + mean_change / 100) OVER (PARTITION BY list_name ORDER BY day_key) AS index_level FROM days"""

QUALITY_MONITOR_SQL = f"""WITH checked AS ({QUARANTINE_BAD_ROWS_SQL}),
rules AS (SELECT unnest(['empty_bar', 'low_above_high', 'nonpositive_close', 'negative_volume', 'weekend_day']) AS rule),
days AS (
  SELECT CAST(fetched_at AS DATE) AS landing_day, rule, count(*) AS rows_landed,
         count(*) FILTER (list_contains(reasons, rule)) AS rows_failed
  FROM checked, rules GROUP BY ALL),
prior AS (
  SELECT *, coalesce(sum(rows_landed) OVER w, 0)::BIGINT AS prior_rows, coalesce(sum(rows_failed) OVER w, 0)::BIGINT AS prior_failed
  FROM days WINDOW w AS (PARTITION BY rule ORDER BY landing_day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT *, rows_failed * prior_rows > 3 * prior_failed * rows_landed AS alert FROM prior"""

LANDING_RECONCILIATION_SQL = f"""WITH paths AS ({ARRIVAL_PATHS_SQL}),
notified AS (
  SELECT object_key, min(received_at) AS seen FROM paths JOIN file_events USING (event_id)
  WHERE status = 'ok' AND starts_with(object_key, 'raw/') GROUP BY object_key),
landed AS (SELECT source_file AS object_key, min(fetched_at) AS seen FROM quote_feed WHERE starts_with(source_file, 'raw/') GROUP BY ALL)
SELECT object_key, 'landed_without_notice' AS issue, seen AS first_seen FROM landed ANTI JOIN notified USING (object_key)
UNION ALL
SELECT object_key, 'notice_without_rows', seen FROM notified ANTI JOIN landed USING (object_key)"""

MARKET_HISTORY_SQL = f"""WITH landed AS (
  WITH {RAW_BARS_CTE} SELECT *, 'feed' AS source FROM raw_bars WHERE ticker IN (SELECT ticker FROM watchlist)),
downloads AS (SELECT *, 'download' AS source FROM ({BACKFILL_INGEST_SQL})),
combined AS (
  SELECT * FROM landed UNION ALL BY NAME SELECT * FROM downloads ANTI JOIN landed USING (ticker, day_key)),
history AS (WITH raw_bars AS (SELECT * EXCLUDE (source) FROM combined), {REFINED_BARS_CTE} SELECT * FROM refined_bars)
SELECT h.*, c.source FROM history h JOIN combined c ON h.symbol = c.ticker AND h.day_key = c.day_key"""
