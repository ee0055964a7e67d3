"""Each job against its reference SQL, on the small scale and the odd-rows copy."""

import pytest

from marketbars.plans import audits, audits_sql, reports, reports_sql, research, research_sql, steps, steps_sql, storage, storage_sql
from tests.compare import diff_rows, duckdb_rows

CASES = {
    "symbol_count": (reports.run_symbol_count, reports_sql.SYMBOL_COUNT_SQL),
    "peak_volume": (reports.run_peak_volume, reports_sql.PEAK_VOLUME_SQL),
    "mean_volume": (reports.run_mean_volume, reports_sql.MEAN_VOLUME_SQL),
    "top_peak_volume": (reports.run_top_peak_volume, reports_sql.TOP_PEAK_VOLUME_SQL),
    "mean_volume_ranking": (reports.run_mean_volume_ranking, reports_sql.MEAN_VOLUME_RANKING_SQL),
    "day_filter": (reports.run_day_filter, reports_sql.DAY_FILTER_SQL),
    "day_range_filter": (reports.run_day_range_filter, reports_sql.DAY_RANGE_FILTER_SQL),
    "latest_session": (reports.run_latest_session, reports_sql.LATEST_SESSION_SQL),
    "close_vs_open": (reports.run_close_vs_open, reports_sql.CLOSE_VS_OPEN_SQL),
    "up_down_days": (reports.run_up_down_days, reports_sql.UP_DOWN_DAYS_SQL),
    "range_stats": (reports.run_range_stats, reports_sql.RANGE_STATS_SQL),
    "return_risk": (reports.run_return_risk, reports_sql.RETURN_RISK_SQL),
    "price_volume_correlation": (reports.run_price_volume_correlation, reports_sql.PRICE_VOLUME_CORRELATION_SQL),
    "indexed_close": (reports.run_indexed_close, reports_sql.INDEXED_CLOSE_SQL),
    "max_drawdown": (reports.run_max_drawdown, reports_sql.MAX_DRAWDOWN_SQL),
    "rolling_volatility": (reports.run_rolling_volatility, reports_sql.ROLLING_VOLATILITY_30_SQL),
    "breakout_days": (reports.run_breakout_days, reports_sql.BREAKOUT_DAYS_SQL),
    "yearly_performance": (reports.run_yearly_performance, reports_sql.YEARLY_PERFORMANCE_SQL),
    "seasonal_month": (reports.run_seasonal_month, reports_sql.SEASONAL_MONTH_SQL),
    "seasonal_weekday": (reports.run_seasonal_weekday, reports_sql.SEASONAL_WEEKDAY_SQL),
    "market_breadth": (reports.run_market_breadth, reports_sql.MARKET_BREADTH_SQL),
    "daily_market_volume": (reports.run_daily_market_volume, reports_sql.DAILY_MARKET_VOLUME_SQL),
    "daily_volume_leaders": (reports.run_daily_volume_leaders, reports_sql.DAILY_VOLUME_LEADERS_SQL),
    "range_performance": (reports.run_range_performance, reports_sql.RANGE_PERFORMANCE_SQL),
    "top_range_gainers": (reports.run_top_range_gainers, reports_sql.TOP_RANGE_GAINERS_SQL),
    "monthly_bars": (reports.run_monthly_bars, reports_sql.MONTHLY_BARS_SQL),
    "weekly_bars": (reports.run_weekly_bars, reports_sql.WEEKLY_BARS_SQL),
    "raw_bars": (reports.raw_bars, reports_sql.RAW_BARS_SQL),
    "refined_bars": (reports.refined_bars, reports_sql.REFINED_BARS_SQL),
    "unpivot_quotes": (storage.run_unpivot_quotes, storage_sql.UNPIVOT_QUOTES_SQL),
    "universe_filter": (storage.run_universe_filter, storage_sql.UNIVERSE_FILTER_SQL),
    "quality_rule_counts": (audits.run_quality_rule_counts, audits_sql.QUALITY_RULE_COUNTS_SQL),
    "duplicate_bar_versions": (audits.run_duplicate_bar_versions, audits_sql.DUPLICATE_BAR_VERSIONS_SQL),
    "late_arrivals": (audits.run_late_arrivals, audits_sql.LATE_ARRIVALS_SQL),
    "landing_delay": (audits.run_landing_delay, audits_sql.LANDING_DELAY_SQL),
    "bar_revisions": (audits.run_bar_revisions, audits_sql.BAR_REVISIONS_SQL),
    "universe_audit": (audits.run_universe_audit, audits_sql.UNIVERSE_AUDIT_SQL),
    "grid_completeness": (audits.run_grid_completeness, storage_sql.GRID_COMPLETENESS_SQL),
    "symbol_coverage": (audits.run_symbol_coverage, audits_sql.SYMBOL_COVERAGE_SQL),
    "bar_gaps": (audits.run_bar_gaps, audits_sql.BAR_GAPS_SQL),
    "arrival_paths": (audits.run_arrival_paths, audits_sql.ARRIVAL_PATHS_SQL),
    "event_dedup": (audits.run_event_dedup, audits_sql.EVENT_DEDUP_SQL),
    "event_error_counts": (audits.run_event_error_counts, audits_sql.EVENT_ERROR_COUNTS_SQL),
    "market_beta": (research.run_market_beta, research_sql.MARKET_BETA_SQL),
    "watchlist_index": (research.run_watchlist_index, research_sql.WATCHLIST_INDEX_SQL),
    "quality_monitor": (research.run_quality_monitor, research_sql.QUALITY_MONITOR_SQL),
    "landing_reconciliation": (research.run_landing_reconciliation, research_sql.LANDING_RECONCILIATION_SQL),
    "days_to_refresh": (audits.run_days_to_refresh, audits_sql.DAYS_TO_REFRESH_SQL),
}

STEPS = [
    "quote_scan",
    "drop_empty_bars",
    "cast_measures",
    "drop_adjusted_close",
    "day_partition_key",
    "rename_columns",
    "day_order_key",
    "price_range",
    "pct_change_1",
    "pct_change_30",
    "pct_change_60",
    "max_close_30",
    "min_close_30",
    "ingest",
    "refine",
]
CASES.update({f"step_{k}": (getattr(steps, f"run_{k}"), getattr(steps_sql, f"{k.upper()}_SQL")) for k in STEPS})

# Jobs that write and read back tables; run on the smallest scale only.
STORED = {
    "load_raw_bars": (storage.run_load_raw_bars, reports_sql.RAW_BARS_SQL),
    "daily_ingest": (storage.run_daily_ingest, storage_sql.DAILY_INGEST_SQL),
    "backfill_ingest": (storage.run_backfill_ingest, storage_sql.BACKFILL_INGEST_SQL),
    "refined_layout_choice": (storage.run_refined_layout, reports_sql.REFINED_BARS_SQL),
    "refine_incremental": (storage.run_refine_incremental, reports_sql.REFINED_SINCE_SQL),
    "trusted_refined": (research.run_trusted_refined, research_sql.TRUSTED_REFINED_SQL),
    "market_history": (research.run_market_history, research_sql.MARKET_HISTORY_SQL),
    "arrival_ledger": (storage.run_arrival_ledger, storage_sql.ARRIVAL_LEDGER_SQL),
    "quarantine_bad_rows": (storage.run_quarantine_bad_rows, audits_sql.QUARANTINE_BAD_ROWS_SQL),
}
STORED.update(
    {
        f"step_{k}": (getattr(steps, f"run_{k}"), getattr(steps_sql, f"{k.upper()}_SQL"))
        for k in ("raw_sink", "raw_table", "catalog_scan", "partition_recovery", "refined_sink", "refined_table")
    }
)


def _check(spark, data_dir, job, sql):
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == list(cols)
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, problems


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    _check(spark, f"{data_root}/{scale}", job, sql)


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_tables_match_reference_sql(spark, data_root, name):
    job, sql = STORED[name]
    _check(spark, f"{data_root}/sf0.001", job, sql)
