"""Data-quality checks on landed vendor rows, download frames and raw bars.

A measure is missing when it is NULL or NaN, and a missing value breaks no
comparison rule; comparisons therefore run on NaN-as-NULL copies (Spark orders
NaN above every number, so `NaN > x` would otherwise be true).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import all_missing, any_missing, day_key, day_of, nan_to_null
from marketbars.operators.cleaning import cast_measures, drop_empty_bars
from marketbars.operators.reshape import grid_symbols
from marketbars.schema import MEASURES, VENDOR_MEASURES, names, QUOTE_FEED

FEED_COLUMNS = names(QUOTE_FEED)

# Row rules of the quarantine, in the order reasons are listed.
ROW_RULES = ("empty_bar", "low_above_high", "nonpositive_close", "negative_volume", "weekend_day")
# Rules of the daily quality report, in report order.
REPORT_RULES = (
    "empty_bar",
    "partial_bar",
    "low_above_high",
    "nonpositive_close",
    "negative_volume",
    "not_midnight",
    "weekend_day",
    "repeated_row",
    "repeated_key",
)

# Rows that one task of the quality report compares, about.
ROWS_PER_TASK = 500_000


def _v(name: str) -> Column:
    return nan_to_null(F.col(name))


def rule_flags() -> dict[str, Column]:
    """Per-row rule predicates, each true or false (never NULL)."""
    empty = all_missing(VENDOR_MEASURES)
    return {
        "empty_bar": empty,
        "partial_bar": ~empty & any_missing(MEASURES),
        "low_above_high": F.coalesce(_v("low") > _v("high"), F.lit(False)),
        "nonpositive_close": F.coalesce(_v("close") <= 0, F.lit(False)),
        "negative_volume": F.coalesce(_v("volume") < 0, F.lit(False)),
        "not_midnight": F.col("date") != day_of("date").cast("timestamp_ntz"),
        "weekend_day": F.weekday(day_of("date")) >= 5,
    }


def validate_rows(feed: DataFrame) -> DataFrame:
    """Every row unchanged plus `reasons` (rules broken, in rule order; empty when
    clean) and `quarantined`."""
    flags = rule_flags()
    reasons = F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in ROW_RULES]))
    return feed.select(*FEED_COLUMNS, reasons.alias("reasons")).withColumn(
        "quarantined", F.size("reasons") > 0
    )


def _stack(cols) -> str:
    pairs = ", ".join(f"'{c}', coalesce(cast(`{c}` as bigint), 0L)" for c in cols)
    return f"stack({len(cols)}, {pairs}) as (rule, rows_failed)"


def quality_rule_counts(feed: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows failing each rule, all nine rules present.

    Rows with one date, file and symbol are copies of each other, so those three columns
    tell repeated rows. Rows are dealt out once, by symbol and day, to as many tasks as
    their number asks for: what a task must remember doesn't grow with the feed.
    """
    flags = rule_flags()
    row_rules = [r for r in REPORT_RULES if r in flags]
    sums = [F.sum(r).alias(r) for r in row_rules]
    rows = feed.select("ticker", "date", "source_file", day_of("date").alias("_day"), *[flags[r].cast("int").alias(r) for r in row_rules])
    dealt = rows.repartition(feed.count() // rows_per_task + 1, "ticker", "_day")
    per_file = dealt.groupBy("ticker", "_day", "date", "source_file").agg(F.count("*").alias("_rows"), *sums)
    per_bar = per_file.groupBy("ticker", "_day").agg(
        F.sum("_rows").alias("_rows"), F.sum(F.col("_rows") - 1).alias("repeated_row"), *sums
    )
    totals = per_bar.agg(*sums, F.sum("repeated_row").alias("repeated_row"), F.sum(F.col("_rows") - 1).alias("repeated_key"))
    return totals.selectExpr(_stack(REPORT_RULES))


def quality_monitor(feed: DataFrame, days_before: int = 30, factor: int = 3) -> DataFrame:
    """Per landing day and row rule, the failures beside those of the landing days before.

    `alert` tells a failure rate of more than `factor` times the earlier one; the first
    failure after a faultless time alerts, and the first landing day never does. After the
    first aggregate there is one row a day, so the windows are bounded by the calendar.
    """
    flags = rule_flags()
    days = feed.groupBy(day_of("fetched_at").alias("landing_day")).agg(
        F.count("*").alias("rows_landed"), *[F.count_if(flags[r]).alias(r) for r in ROW_RULES]
    )
    rules = days.selectExpr("landing_day", "rows_landed", _stack(ROW_RULES))
    before = Window.partitionBy("rule").orderBy("landing_day").rowsBetween(-days_before, -1)
    counts = rules.select(
        "landing_day",
        "rule",
        "rows_landed",
        "rows_failed",
        F.coalesce(F.sum("rows_landed").over(before), F.lit(0)).alias("prior_rows"),
        F.coalesce(F.sum("rows_failed").over(before), F.lit(0)).alias("prior_failed"),
    )
    jumped = F.col("rows_failed") * F.col("prior_rows") > factor * F.col("prior_failed") * F.col("rows_landed")
    return counts.withColumn("alert", jumped)


def duplicate_bar_versions(feed: DataFrame) -> DataFrame:
    """Symbol-days delivered more than once: rows, distinct value versions, files.

    Equal deliveries are counted together first, so the distinct counts see few rows.
    """
    deliveries = feed.groupBy("ticker", day_key("date").alias("day_key"), "source_file", *VENDOR_MEASURES).agg(
        F.count("*").alias("_rows")
    )
    return (
        deliveries.groupBy("ticker", "day_key")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.count_distinct(F.struct(*VENDOR_MEASURES)).alias("version_count"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .where(F.col("row_count") > 1)
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Per (ticker, day_key) of non-empty rows, the first `fetched_at`."""
    return (
        drop_empty_bars(feed)
        .withColumn("day_key", day_key("date"))
        .groupBy("ticker", "day_key")
        .agg(F.min("fetched_at").alias("first_fetched_at"))
    )


def late_arrivals(feed: DataFrame, max_lag_days: int = 4) -> DataFrame:
    """Bars first delivered more than `max_lag_days` calendar days after their day."""
    first = first_deliveries(feed)
    lag = F.datediff(day_of("first_fetched_at"), F.to_date("day_key", "yyyyMMdd"))
    return first.select("ticker", "day_key", "first_fetched_at", lag.alias("lag_days")).where(
        F.col("lag_days") > max_lag_days
    )


def landing_delay(feed: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per day: bars delivered, earliest and latest first-delivery delay in hours
    from the day's midnight, and bars first delivered after `late_hours`."""
    first = first_deliveries(feed)
    midnight = F.to_date("day_key", "yyyyMMdd").cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", midnight, F.col("first_fetched_at")) / F.lit(3_600_000_000.0)
    return (
        first.withColumn("_delay", hours)
        .groupBy("day_key")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.min("_delay").alias("min_delay_hours"),
            F.max("_delay").alias("max_delay_hours"),
            F.count_if(F.col("_delay") > late_hours).alias("late_bars"),
        )
    )


def bar_revisions(feed: DataFrame) -> DataFrame:
    """Each delivery of a bar whose values differ from the delivery before it.

    An index that is polled all day has very many deliveries of one bar. They are compared
    within each hour of fetching; only the first and last of every hour then meet, to
    compare across hours.
    """
    versions = cast_measures(drop_empty_bars(feed)).withColumn("day_key", day_key("date")).distinct()
    order = ("fetched_at", "source_file", "date")
    hour = Window.partitionBy("ticker", "day_key", F.date_trunc("hour", "fetched_at")).orderBy(*order)
    bar = Window.partitionBy("ticker", "day_key").orderBy(*order)
    values = F.struct(*MEASURES)
    in_hour = versions.select(
        *("ticker", "day_key", *order),
        values.alias("_now"),
        F.lag(values).over(hour).alias("_before"),
        F.lead(F.lit(1)).over(hour).isNull().alias("_last"),
    )
    ends = in_hour.where(F.col("_before").isNull() | F.col("_last"))
    across = ends.withColumn("_before", F.coalesce("_before", F.lag("_now").over(bar))).where("_before is not null")
    inside = in_hour.where("_before is not null and not _last")
    changed = inside.unionByName(across).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return changed.select(
        *("ticker", "day_key", "fetched_at", "source_file"),
        F.col("_before.close").alias("prev_close"),
        F.col("_now.close").alias("close"),
        F.col("_before.volume").alias("prev_volume"),
        F.col("_now.volume").alias("volume"),
    )


def universe_audit(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Symbols listed but never delivered, and delivered but never listed (exact text)."""
    listed = watchlist.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    delivered = drop_empty_bars(feed).select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return listed.join(delivered, "ticker", "left_anti").withColumn("issue", F.lit("listed_without_bars")).unionByName(
        delivered.join(listed, "ticker", "left_anti").withColumn("issue", F.lit("bars_without_listing"))
    )


def grid_completeness(wide: DataFrame, sep: str = "__") -> DataFrame:
    """Per download run: dates, symbols per row, empty and partly empty symbol cells.

    Each row's cells become an array of six-measure structs that higher-order
    `filter` calls count, so rows are neither exploded into cells nor shuffled
    more than once, and the expression stays small however many symbols there are.
    """
    codes = grid_symbols(wide.columns, sep)
    present = set(wide.columns)

    def measure(m: str, code: str) -> Column:
        name = f"{m}{sep}{code}"
        return (F.col(f"`{name}`") if name in present else F.lit(None)).cast("double").alias(m)

    cells = F.array(*[F.struct(*[measure(m, code) for m in VENDOR_MEASURES]) for code in codes])

    def empty(c: Column) -> Column:
        return all_missing([c[m] for m in VENDOR_MEASURES])

    def partial(c: Column) -> Column:
        return any_missing([c[m] for m in VENDOR_MEASURES]) & ~empty(c)

    per_row = wide.select(
        "run_id",
        F.size(F.filter(cells, empty)).alias("_missing"),
        F.size(F.filter(cells, partial)).alias("_partial"),
    )
    return per_row.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("dates"),
        F.lit(len(codes)).cast("int").alias("symbols"),
        F.sum("_missing").cast("bigint").alias("missing_cells"),
        F.sum("_partial").cast("bigint").alias("partial_cells"),
    )


def market_calendar(raw: DataFrame) -> DataFrame:
    """Every day with a bar: whether it is a market day (Monday to Friday), the number of
    market days up to it, and the market days before and after it.

    One row per day, so its windows and its broadcast are bounded by the calendar.
    """
    days = raw.select("day_key").distinct()
    market = F.when(F.weekday(F.to_date("day_key", "yyyyMMdd")) < 5, F.col("day_key"))
    order = Window.orderBy("day_key")
    return days.select(
        "day_key",
        market.isNotNull().alias("is_market"),
        F.count(market).over(order).alias("session"),
        F.last(market, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("market_before"),
        F.first(market, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("market_after"),
    )


def symbol_coverage(raw: DataFrame) -> DataFrame:
    """Per ticker: first and last day, bars, and market sessions in between without a bar.

    Market days are the weekdays on which any raw bar exists.
    """
    numbered = raw.select("ticker", "day_key").join(F.broadcast(market_calendar(raw)), "day_key")
    market = F.col("is_market").cast("long")
    sessions = F.max("session") - F.min(F.col("session") - market)
    return numbered.groupBy("ticker").agg(
        F.min("day_key").alias("first_day"),
        F.max("day_key").alias("last_day"),
        F.count("*").alias("bars"),
        (sessions - F.sum(market)).alias("missing_days"),
    )


def bar_gaps(raw: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Runs of at least `min_sessions` consecutive market sessions on which a
    symbol has no bar, between two of its bars: halts, suspensions, feed outages.

    A window per ticker (bounded by the number of sessions) compares each bar's place in
    the calendar with that of the bar before.
    """
    numbered = raw.select("ticker", "day_key").join(F.broadcast(market_calendar(raw).where("is_market")), "day_key")
    bars = Window.partitionBy("ticker").orderBy("session")
    return numbered.select(
        "ticker",
        F.lag("market_after").over(bars).alias("gap_start"),
        F.col("market_before").alias("gap_end"),
        (F.col("session") - F.lag("session").over(bars) - 1).alias("missing_sessions"),
    ).where(F.col("missing_sessions") >= min_sessions)


__all__ = [
    "REPORT_RULES",
    "ROW_RULES",
    "bar_gaps",
    "bar_revisions",
    "duplicate_bar_versions",
    "first_deliveries",
    "grid_completeness",
    "landing_delay",
    "late_arrivals",
    "market_calendar",
    "quality_monitor",
    "quality_rule_counts",
    "rule_flags",
    "symbol_coverage",
    "universe_audit",
    "validate_rows",
]
