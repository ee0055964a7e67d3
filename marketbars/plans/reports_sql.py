"""Reference SQL (DuckDB dialect) stating what each report returns, over the
source tables registered as views under their own names (`quote_feed`, ...).

The tests run these next to the Spark jobs and compare the results. The common
table expressions restate the raw and refined bar rules in plain SQL.
"""

from __future__ import annotations


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


# Vendor rows without any measure are not bars.
EMPTY_ROW = " AND ".join(_missing(c) for c in ("open", "high", "low", "close", "adj_close", "volume"))

# One current bar per (ticker, day): the latest fetch, then the greatest file name.
RAW_BARS_CTE = f"""raw_bars AS (
  SELECT date, ticker, open, high, low, close, volume, day_key FROM (
    SELECT date, ticker, {_nan_null('open')}, {_nan_null('high')}, {_nan_null('low')},
           {_nan_null('close')}, {_nan_null('volume')},
           strftime(date, '%Y%m%d') AS day_key,
           row_number() OVER (PARTITION BY ticker, strftime(date, '%Y%m%d')
                              ORDER BY fetched_at DESC, source_file DESC, date DESC) AS rn
    FROM quote_feed
    WHERE NOT ({EMPTY_ROW})
  ) WHERE rn = 1
)"""

_W = "PARTITION BY ticker ORDER BY day_key"


def _change(k: int) -> str:
    prev = f"lag(close, {k}) OVER ({_W})"
    return f"(close - {prev}) / NULLIF({prev}, 0) * 100 AS pct_change_{k}"


# The refined columns: renamed bar, range, 1/30/60-bar changes, 30-bar extremes.
REFINED_BARS_CTE = f"""refined_bars AS (
  SELECT date AS bar_ts, close AS close_price, open AS open_price, high AS high_price,
         low AS low_price, volume AS traded_volume, high - low AS price_range,
         {_change(1)}, {_change(30)}, {_change(60)},
         max(close) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS max_close_30,
         min(close) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS min_close_30,
         day_key, ticker AS symbol
  FROM raw_bars
)"""

BARS = f"WITH {RAW_BARS_CTE}, {REFINED_BARS_CTE}"
IN_RANGE = "CAST(day_key AS INTEGER) BETWEEN 20260101 AND 20260109"

RAW_BARS_SQL = f"WITH {RAW_BARS_CTE} SELECT * FROM raw_bars"
REFINED_BARS_SQL = f"{BARS} SELECT * FROM refined_bars"
REFINED_SINCE_SQL = f"{BARS} SELECT * FROM refined_bars WHERE day_key >= '20260101'"

SYMBOL_COUNT_SQL = f"{BARS} SELECT count(DISTINCT symbol) AS symbol_count FROM refined_bars WHERE {IN_RANGE}"

PEAK_VOLUME_SQL = (
    f"{BARS} SELECT symbol, max(traded_volume) AS peak_volume FROM refined_bars WHERE {IN_RANGE} GROUP BY symbol"
)

MEAN_VOLUME_SQL = (
    f"{BARS} SELECT symbol, avg(traded_volume) AS mean_volume FROM refined_bars WHERE {IN_RANGE} GROUP BY symbol"
)

TOP_PEAK_VOLUME_SQL = f"""{BARS}
SELECT symbol, max(traded_volume) AS peak_volume FROM refined_bars WHERE {IN_RANGE}
GROUP BY symbol ORDER BY peak_volume DESC NULLS LAST, symbol LIMIT 1"""

MEAN_VOLUME_RANKING_SQL = f"""{BARS}
SELECT symbol, mean_volume,
       CAST(row_number() OVER (ORDER BY mean_volume DESC NULLS LAST, symbol) AS INTEGER) AS rank_no
FROM (SELECT symbol, avg(traded_volume) AS mean_volume FROM refined_bars WHERE {IN_RANGE} GROUP BY symbol)
ORDER BY rank_no"""

DAY_FILTER_SQL = f"{BARS} SELECT * FROM refined_bars WHERE day_key = '20260102'"

DAY_RANGE_FILTER_SQL = f"{BARS} SELECT * FROM refined_bars WHERE {IN_RANGE}"

LATEST_SESSION_SQL = f"""WITH {RAW_BARS_CTE}
SELECT * FROM raw_bars WHERE day_key IN (SELECT DISTINCT day_key FROM raw_bars ORDER BY day_key DESC LIMIT 1)"""

CLOSE_VS_OPEN_SQL = f"""{BARS}
SELECT symbol, day_key,
       (close_price - open_price) / NULLIF(open_price, 0) * 100 AS intraday_pct,
       CASE WHEN close_price > open_price THEN 'up' WHEN close_price < open_price THEN 'down'
            WHEN close_price = open_price THEN 'flat' END AS direction
FROM refined_bars"""

UP_DOWN_DAYS_SQL = f"""{BARS}
SELECT symbol, count(*) AS bars,
       count(*) FILTER (WHERE close_price > open_price) AS up_days,
       count(*) FILTER (WHERE close_price < open_price) AS down_days,
       count(*) FILTER (WHERE close_price = open_price) AS flat_days
FROM refined_bars GROUP BY symbol"""

RANGE_STATS_SQL = f"""{BARS}
SELECT symbol, avg(price_range) AS mean_range, max(price_range) AS max_range,
       avg(price_range / NULLIF(close_price, 0) * 100) AS mean_rel_range
FROM refined_bars GROUP BY symbol"""

RETURN_RISK_SQL = f"""{BARS}
SELECT symbol, n_returns, mean_return, volatility, mean_return / NULLIF(volatility, 0) AS return_per_risk
FROM (SELECT symbol, count(pct_change_1) AS n_returns, avg(pct_change_1) AS mean_return,
             CASE WHEN count(pct_change_1) >= 2 THEN stddev_samp(pct_change_1) END AS volatility
      FROM refined_bars GROUP BY symbol)"""

PRICE_VOLUME_CORRELATION_SQL = f"""{BARS}
SELECT symbol, pairs,
       CASE WHEN pairs >= 2 AND vx > 0 AND vy > 0 THEN cov / sqrt(vx * vy) END AS correlation
FROM (SELECT symbol,
             count(*) FILTER (WHERE close_price IS NOT NULL AND traded_volume IS NOT NULL) AS pairs,
             covar_samp(close_price, traded_volume) FILTER (WHERE close_price IS NOT NULL AND traded_volume IS NOT NULL) AS cov,
             var_samp(close_price) FILTER (WHERE close_price IS NOT NULL AND traded_volume IS NOT NULL) AS vx,
             var_samp(traded_volume) FILTER (WHERE close_price IS NOT NULL AND traded_volume IS NOT NULL) AS vy
      FROM refined_bars GROUP BY symbol)"""

INDEXED_CLOSE_SQL = f"""{BARS}, base AS (
  SELECT symbol, arg_min(close_price, day_key) AS base_close, min(day_key) AS base_day
  FROM refined_bars WHERE close_price IS NOT NULL AND close_price <> 0 GROUP BY symbol
)
SELECT r.symbol, r.day_key, r.close_price,
       CASE WHEN r.day_key >= b.base_day THEN r.close_price / b.base_close * 100 END AS close_index
FROM refined_bars r LEFT JOIN base b ON r.symbol = b.symbol"""

MAX_DRAWDOWN_SQL = f"""{BARS}
SELECT symbol, max(CASE WHEN close_price IS NOT NULL AND peak > 0 THEN (peak - close_price) / peak * 100 END)
       AS max_drawdown_pct
FROM (SELECT symbol, close_price,
             max(close_price) OVER (PARTITION BY symbol ORDER BY day_key
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM refined_bars)
GROUP BY symbol"""

_F30 = "PARTITION BY symbol ORDER BY day_key ROWS BETWEEN 29 PRECEDING AND CURRENT ROW"
ROLLING_VOLATILITY_30_SQL = f"""{BARS}
SELECT symbol, day_key,
       CASE WHEN count(pct_change_1) OVER ({_F30}) >= 2 THEN stddev_samp(pct_change_1) OVER ({_F30}) END
       AS volatility_30
FROM refined_bars"""

BREAKOUT_DAYS_SQL = f"""{BARS}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day_key) AS pos FROM refined_bars
)
SELECT symbol, day_key, 'high' AS kind, close_price FROM numbered
WHERE pos >= 30 AND close_price IS NOT NULL AND close_price = max_close_30
UNION ALL
SELECT symbol, day_key, 'low' AS kind, close_price FROM numbered
WHERE pos >= 30 AND close_price IS NOT NULL AND close_price = min_close_30"""

YEARLY_PERFORMANCE_SQL = f"""{BARS}
SELECT symbol, year, bars, first_close, last_close,
       (last_close - first_close) / NULLIF(first_close, 0) * 100 AS change_pct
FROM (SELECT symbol, CAST(substr(day_key, 1, 4) AS INTEGER) AS year, count(*) AS bars,
             arg_min(close_price, day_key) FILTER (WHERE close_price IS NOT NULL) AS first_close,
             arg_max(close_price, day_key) FILTER (WHERE close_price IS NOT NULL) AS last_close
      FROM refined_bars GROUP BY ALL)"""

SEASONAL_MONTH_SQL = f"""{BARS}
SELECT CAST(substr(day_key, 5, 2) AS INTEGER) AS month, count(*) AS bars,
       avg(pct_change_1) AS mean_change, avg(traded_volume) AS mean_volume
FROM refined_bars GROUP BY ALL"""

SEASONAL_WEEKDAY_SQL = f"""{BARS}
SELECT CAST(isodow(strptime(day_key, '%Y%m%d')) AS INTEGER) AS weekday, count(*) AS bars,
       avg(pct_change_1) AS mean_change, avg(traded_volume) AS mean_volume
FROM refined_bars GROUP BY ALL"""

MARKET_BREADTH_SQL = f"""{BARS}
SELECT day_key, count(*) AS symbols,
       count(*) FILTER (WHERE pct_change_1 > 0) AS advancers,
       count(*) FILTER (WHERE pct_change_1 < 0) AS decliners,
       count(*) FILTER (WHERE pct_change_1 = 0) AS unchanged
FROM refined_bars GROUP BY day_key"""

DAILY_MARKET_VOLUME_SQL = f"""{BARS}
SELECT day_key, count(*) AS symbols, sum(traded_volume) AS total_volume FROM refined_bars GROUP BY day_key"""

DAILY_VOLUME_LEADERS_SQL = f"""{BARS}
SELECT day_key, rank_no, symbol, traded_volume FROM (
  SELECT day_key, symbol, traded_volume,
         CAST(row_number() OVER (PARTITION BY day_key ORDER BY traded_volume DESC, symbol) AS INTEGER) AS rank_no
  FROM refined_bars WHERE traded_volume IS NOT NULL
) WHERE rank_no <= 5"""

_RANGE_PERFORMANCE = f"""SELECT symbol, first_close, last_close,
       (last_close - first_close) / NULLIF(first_close, 0) * 100 AS change_pct
FROM (SELECT symbol,
             arg_min(close_price, day_key) FILTER (WHERE close_price IS NOT NULL) AS first_close,
             arg_max(close_price, day_key) FILTER (WHERE close_price IS NOT NULL) AS last_close
      FROM refined_bars WHERE {IN_RANGE} GROUP BY symbol)"""

RANGE_PERFORMANCE_SQL = f"{BARS} {_RANGE_PERFORMANCE}"

TOP_RANGE_GAINERS_SQL = f"""{BARS}
SELECT CAST(row_number() OVER (ORDER BY change_pct DESC, symbol) AS INTEGER) AS rank_no,
       symbol, first_close, last_close, change_pct
FROM ({_RANGE_PERFORMANCE}) WHERE change_pct IS NOT NULL
ORDER BY change_pct DESC, symbol LIMIT 10"""


def _ohlcv_sql(period: str, name: str) -> str:
    return f"""{BARS}
SELECT symbol, {period} AS {name}, count(*) AS bars,
       arg_min(open_price, day_key) FILTER (WHERE open_price IS NOT NULL) AS open,
       max(high_price) AS high, min(low_price) AS low,
       arg_max(close_price, day_key) FILTER (WHERE close_price IS NOT NULL) AS close,
       sum(traded_volume) AS volume
FROM refined_bars GROUP BY ALL"""


MONTHLY_BARS_SQL = _ohlcv_sql("substr(day_key, 1, 6)", "month")
WEEKLY_BARS_SQL = _ohlcv_sql("CAST(date_trunc('week', strptime(day_key, '%Y%m%d')) AS DATE)", "week_start")
