"""Reference SQL (DuckDB dialect) for the quality and notification reports, over
the source tables registered as views under their own names."""

from __future__ import annotations

from marketbars.plans.reports_sql import EMPTY_ROW, RAW_BARS_CTE

_DAY = "strftime(date, '%Y%m%d')"


def _m(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


QUALITY_RULE_COUNTS_SQL = f"""
WITH t AS (
  SELECT
    count(*) FILTER (WHERE {EMPTY_ROW}) AS empty_bar,
    count(*) FILTER (WHERE NOT ({EMPTY_ROW}) AND ((open IS NULL OR isnan(open)) OR (high IS NULL OR isnan(high))
                     OR (low IS NULL OR isnan(low)) OR (close IS NULL OR isnan(close))
                     OR (volume IS NULL OR isnan(volume)))) AS partial_bar,
    count(*) FILTER (WHERE {_m('low')} > {_m('high')}) AS low_above_high,
    count(*) FILTER (WHERE {_m('close')} <= 0) AS nonpositive_close,
    count(*) FILTER (WHERE {_m('volume')} < 0) AS negative_volume,
    count(*) FILTER (WHERE date <> CAST(CAST(date AS DATE) AS TIMESTAMP)) AS not_midnight,
    count(*) FILTER (WHERE isodow(date) >= 6) AS weekend_day,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quote_feed)) AS repeated_row,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT ticker, CAST(date AS DATE) FROM quote_feed)) AS repeated_key
  FROM quote_feed
)
UNPIVOT t ON empty_bar, partial_bar, low_above_high, nonpositive_close, negative_volume, not_midnight,
             weekend_day, repeated_row, repeated_key INTO NAME rule VALUE rows_failed"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT *, len(reasons) > 0 AS quarantined FROM (
  SELECT *, list_filter([
      CASE WHEN {EMPTY_ROW} THEN 'empty_bar' END,
      CASE WHEN {_m('low')} > {_m('high')} THEN 'low_above_high' END,
      CASE WHEN {_m('close')} <= 0 THEN 'nonpositive_close' END,
      CASE WHEN {_m('volume')} < 0 THEN 'negative_volume' END,
      CASE WHEN isodow(date) >= 6 THEN 'weekend_day' END], lambda x: x IS NOT NULL) AS reasons
  FROM quote_feed)"""

DUPLICATE_BAR_VERSIONS_SQL = f"""
SELECT ticker, {_DAY} AS day_key, count(*) AS row_count,
       count(DISTINCT struct_pack(open, high, low, close, adj_close, volume)) AS version_count,
       count(DISTINCT source_file) AS file_count
FROM quote_feed GROUP BY ALL HAVING count(*) > 1"""

_FIRST = f"""first AS (
  SELECT ticker, {_DAY} AS day_key, min(fetched_at) AS first_fetched_at
  FROM quote_feed WHERE NOT ({EMPTY_ROW}) GROUP BY ALL
)"""

LATE_ARRIVALS_SQL = f"""WITH {_FIRST}
SELECT ticker, day_key, first_fetched_at, lag_days FROM (
  SELECT *, CAST(date_diff('day', CAST(strptime(day_key, '%Y%m%d') AS DATE), CAST(first_fetched_at AS DATE))
                 AS INTEGER) AS lag_days FROM first
) WHERE lag_days > 4"""

LANDING_DELAY_SQL = f"""WITH {_FIRST}, d AS (
  SELECT day_key, (epoch_us(first_fetched_at) - epoch_us(strptime(day_key, '%Y%m%d'))) / 3600000000.0 AS delay
  FROM first
)
SELECT day_key, count(*) AS bars, min(delay) AS min_delay_hours, max(delay) AS max_delay_hours,
       count(*) FILTER (WHERE delay > 48) AS late_bars
FROM d GROUP BY day_key"""

BAR_REVISIONS_SQL = f"""
WITH v AS (
  SELECT DISTINCT date, ticker, {_m('open')} AS open, {_m('high')} AS high, {_m('low')} AS low,
         {_m('close')} AS close, {_m('adj_close')} AS adj_close, {_m('volume')} AS volume,
         fetched_at, source_file, {_DAY} AS day_key
  FROM quote_feed WHERE NOT ({EMPTY_ROW})
), o AS (
  SELECT *, row_number() OVER w AS pos,
         lag(open) OVER w AS p_open, lag(high) OVER w AS p_high, lag(low) OVER w AS p_low,
         lag(close) OVER w AS prev_close, lag(volume) OVER w AS prev_volume
  FROM v WINDOW w AS (PARTITION BY ticker, day_key ORDER BY fetched_at, source_file, date)
)
SELECT ticker, day_key, fetched_at, source_file, prev_close, close, prev_volume, volume FROM o
WHERE pos > 1 AND NOT (open IS NOT DISTINCT FROM p_open AND high IS NOT DISTINCT FROM p_high
                       AND low IS NOT DISTINCT FROM p_low AND close IS NOT DISTINCT FROM prev_close
                       AND volume IS NOT DISTINCT FROM prev_volume)"""

UNIVERSE_AUDIT_SQL = f"""
WITH listed AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL),
     delivered AS (SELECT DISTINCT ticker FROM quote_feed WHERE NOT ({EMPTY_ROW}))
SELECT ticker, 'listed_without_bars' AS issue FROM listed WHERE ticker NOT IN (SELECT ticker FROM delivered)
UNION ALL
SELECT ticker, 'bars_without_listing' AS issue FROM delivered WHERE ticker NOT IN (SELECT ticker FROM listed)"""

SYMBOL_COVERAGE_SQL = f"""WITH {RAW_BARS_CTE},
market AS (SELECT DISTINCT day_key FROM raw_bars WHERE isodow(strptime(day_key, '%Y%m%d')) <= 5),
spans AS (
  SELECT ticker, min(day_key) AS first_day, max(day_key) AS last_day, count(*) AS bars
  FROM raw_bars GROUP BY ticker
)
SELECT s.ticker, s.first_day, s.last_day, s.bars,
       (SELECT count(*) FROM market m WHERE m.day_key BETWEEN s.first_day AND s.last_day
          AND NOT EXISTS (SELECT 1 FROM raw_bars r WHERE r.ticker = s.ticker AND r.day_key = m.day_key))
       AS missing_days
FROM spans s"""

_BAD_ESCAPE = "'%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)'"

_RECORDS = f"""parsed AS (
  SELECT event_id, payload, json_valid(payload) AS valid,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.Records') END AS rtype,
         CASE WHEN json_valid(payload) THEN json_array_length(payload, '$.Records') END AS n_records
  FROM events
), records AS (
  SELECT p.event_id, json_extract_string(r.value, '$.s3.bucket.name') AS bucket,
         json_extract_string(r.value, '$.s3.object.key') AS raw_key
  FROM parsed p, json_each(p.payload, '$.Records') r
  WHERE p.valid AND p.rtype = 'ARRAY'
), decoded AS (
  SELECT *, bucket IS NOT NULL AND raw_key IS NOT NULL AND NOT regexp_matches(raw_key, {_BAD_ESCAPE}) AS ok
  FROM records
)"""

ARRIVAL_PATHS_SQL = f"""WITH events AS (SELECT * FROM file_events), {_RECORDS}
SELECT event_id, bucket,
       CASE WHEN ok THEN url_decode(replace(raw_key, '+', ' ')) END AS object_key,
       CASE WHEN ok THEN 's3://' || bucket || '/' || url_decode(replace(raw_key, '+', ' ')) END AS path,
       CASE WHEN ok THEN 'ok' ELSE 'error' END AS status
FROM decoded
UNION ALL
SELECT event_id, NULL, NULL, NULL, 'error' FROM parsed
WHERE NOT valid OR rtype IS DISTINCT FROM 'ARRAY' OR n_records = 0"""

EVENT_DEDUP_SQL = """
SELECT event_id, min(received_at) AS first_received_at, count(*) AS deliveries,
       arg_min(payload, (received_at, payload)) AS payload
FROM file_events GROUP BY event_id"""

EVENT_ERROR_COUNTS_SQL = f"""WITH events AS ({EVENT_DEDUP_SQL}), {_RECORDS}, t AS (
  SELECT
    (SELECT count(*) FROM parsed WHERE NOT valid) AS invalid_json,
    (SELECT count(*) FROM parsed WHERE valid AND (rtype IS NULL OR rtype NOT IN ('ARRAY'))) AS no_records,
    (SELECT count(*) FROM parsed WHERE valid AND rtype = 'ARRAY' AND n_records = 0) AS empty_records,
    (SELECT count(*) FROM decoded WHERE ok) AS ok,
    (SELECT count(*) FROM decoded WHERE NOT ok) AS bad_key
)
UNPIVOT t ON invalid_json, no_records, empty_records, ok, bad_key INTO NAME outcome VALUE n"""

DAYS_TO_REFRESH_SQL = f"""WITH paths AS ({ARRIVAL_PATHS_SQL})
SELECT day_key, count(DISTINCT path) AS files, count(DISTINCT event_id) AS events FROM (
  SELECT *, regexp_extract(object_key, '(^|/)day_key=([0-9]{{8}})(/|$)', 2) AS day_key FROM paths
  WHERE status = 'ok' AND starts_with(object_key, 'raw/')
) WHERE day_key <> '' GROUP BY day_key"""

BAR_GAPS_SQL = f"""WITH {RAW_BARS_CTE},
calendar AS (
  SELECT day_key, row_number() OVER (ORDER BY day_key) AS session
  FROM (SELECT DISTINCT day_key FROM raw_bars WHERE isodow(strptime(day_key, '%Y%m%d')) <= 5)
),
numbered AS (
  SELECT r.ticker, c.session, lag(c.session) OVER (PARTITION BY r.ticker ORDER BY c.session) AS prev
  FROM raw_bars r JOIN calendar c USING (day_key)
)
SELECT n.ticker, a.day_key AS gap_start, b.day_key AS gap_end, n.session - n.prev - 1 AS missing_sessions
FROM numbered n JOIN calendar a ON a.session = n.prev + 1 JOIN calendar b ON b.session = n.session - 1
WHERE n.session - n.prev - 1 >= 2"""
