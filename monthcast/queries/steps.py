"""Individual steps of the daily run, in execution order, for inspecting intermediate results."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions import calendar, trailing
from monthcast.functions.trailing import WindowFeature
from monthcast.jobs.daily import estimate_run
from monthcast.jobs.publish import published_rows
from monthcast.operators import comparisons, monthly, summaries
from monthcast.operators.comparisons import SnapshotLookup
from monthcast.operators.keys import add_suffix
from monthcast.operators.origins import filter_origins, matches_origin_loosely
from monthcast.operators.rollup import (
    PARTIAL_SUFFIX,
    compute_daily_totals,
    roll_up,
    roll_up_both_feeds,
)
from monthcast.operators.windows import add_window_features, running_totals
from monthcast.plans.estimates import estimate_changes, estimate_levels
from monthcast.plans.extract import extract
from monthcast.plans.features import DIFFERENCE_LAGS, WINDOW_SIZES, WINDOWED_METRICS
from monthcast.queries.common import (
    TODAYS_RUN,
    load_stored_model,
    table,
    load_three_feeds,
    load_two_feeds,
)
from monthcast.reports.tracking import compare_with_last_month
from monthcast.schemas import (
    DATE,
    LOADED_AT,
    METRICS,
    MONTH,
    PORTAL,
    SECTIONS,
    SITE,
    VIEW,
)
from monthcast.sources import feeds
from monthcast.sources.exports import extract_export_fields


def filter_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the daily feed to the portal origin, ignoring case and padding."""
    return _load_daily_feed(spark, data_dir).filter(matches_origin_loosely(PORTAL))


def filter_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each feed to its date range for today's run, keeping all origins."""
    return (
        load_three_feeds(spark, data_dir)
        .map(lambda feed, df: df.filter(TODAYS_RUN.covers(feed)))
        .stacked()
    )


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort today's monthly extract by date, descending."""
    monthly_df = extract(load_two_feeds(spark, data_dir), TODAYS_RUN).monthly
    return monthly_df.orderBy(F.desc(DATE), SITE, VIEW, LOADED_AT, *METRICS)


def cast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each export line's metrics to integers, with an error reason for lines that fail the strict cast."""
    return _convert_export_lines(spark, data_dir, feeds.try_cast_metrics, METRICS)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export line's date, with an error reason for lines that fail to parse."""
    return _convert_export_lines(spark, data_dir, feeds.try_cast_dates, [DATE])


def filter_allowed_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the daily feed to exact matches of the portal origin."""
    return filter_origins(_load_daily_feed(spark, data_dir))


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month key for each date in the monthly feed. Sites use either the first or last day of the month."""
    return _build_date_features(
        table(spark, data_dir, "audience_monthly"), {MONTH: calendar.month_key(DATE)}
    )


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total users per site and month."""
    return monthly.monthly_totals(table(spark, data_dir, "audience_monthly"))


def shift_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly total with the keys of the next three months, which use it as a lag feature."""
    shifted_keys = {
        f"{MONTH}_{months}": calendar.shift_month_key(F.col(MONTH), months)
        for months in monthly.LAGS.values()
    }
    return monthly_totals(spark, data_dir).withColumns(shifted_keys)


def daily_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the metrics per site and day."""
    return compute_daily_totals(_load_daily_feed(spark, data_dir), METRICS)


def daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of sessions per site and day."""
    return roll_up(_load_daily_feed(spark, data_dir)).select(
        SITE, DATE, "sessions_median"
    )


def daily_distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sections per site and day."""
    return roll_up(_load_daily_feed(spark, data_dir), origins=SECTIONS).select(
        SITE, DATE, "origens"
    )


def daily_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (site, month, date) key of every row in the feature tables."""
    return daily_sums(spark, data_dir).select(SITE, MONTH, DATE)


def monthly_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user totals of the previous three calendar months to each daily row."""
    daily_df = monthly.attach_lags_and_labels(
        daily_month_key(spark, data_dir), monthly_totals(spark, data_dir)
    )
    return daily_df.drop(*monthly.LABELS)


def fraction_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed fraction of the month for each date in the daily feed."""
    return _build_date_features(
        _load_daily_feed(spark, data_dir),
        {"frac_of_month": calendar.fraction_of_month(DATE)},
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weekday and month from each date in the daily feed."""
    return _build_date_features(
        _load_daily_feed(spark, data_dir), calendar.calendar_columns(DATE)
    ).select(SITE, DATE, "weekday", "month")


def days_to_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days remaining in the month for each date in the daily feed."""
    return _build_date_features(
        _load_daily_feed(spark, data_dir),
        {"days_end_month": calendar.days_to_month_end(DATE)},
    )


def month_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily users and sessions with their running totals within the month."""
    metrics = ("users", "sessions")
    return add_window_features(
        compute_daily_totals(_load_daily_feed(spark, data_dir), metrics),
        running_totals(metrics),
    )


def lag_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's difference from its value 7, 3 and 1 rows earlier."""
    return _compute_rolling_stats(
        spark, data_dir, "{}_diff_{}d", DIFFERENCE_LAGS, trailing.difference
    )


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's rolling median over 7- and 3-row windows."""
    return _compute_rolling_stats(
        spark, data_dir, "{}_median_window_{}D", WINDOW_SIZES, trailing.median
    )


def rolling_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's coefficient of variation over windows of up to 7 and 3 rows within the month."""
    return _compute_rolling_stats(
        spark, data_dir, "{}_cv_window_{}D", WINDOW_SIZES, trailing.variation
    )


def rolling_cv_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's coefficient of variation over complete 7- and 3-row windows only."""
    return _compute_rolling_stats(
        spark,
        data_dir,
        "{}_cv_window{}D",
        WINDOW_SIZES,
        partial(trailing.variation, complete=True),
    )


def monthly_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month differences across the previous three months for each day."""
    trend_df = monthly_lags(spark, data_dir).withColumns(
        comparisons.monthly_trend_columns()
    )
    return trend_df.select(SITE, DATE, "delta_d1_d2", "delta_d2_d3")


def monthly_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month ratios across the previous three months for each day."""
    trend_df = monthly_lags(spark, data_dir).withColumns(
        comparisons.monthly_trend_columns()
    )
    return trend_df.select(SITE, DATE, "r_delta_d1_d2", "r_delta_d2_d3")


def suffix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a suffix to the month-to-date metric columns to distinguish them from the daily ones."""
    return add_suffix(
        roll_up(table(spark, data_dir, "audience_partial")),
        PARTIAL_SUFFIX,
        keep=(SITE, MONTH, DATE),
    )


def partial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's metrics to its month-to-date snapshot, keeping days without one."""
    return roll_up_both_feeds(
        _load_daily_feed(spark, data_dir), table(spark, data_dir, "audience_partial")
    ).filter("users IS NOT NULL")


def daily_vs_partial_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily metric's relative difference from its month-to-date snapshot."""
    ratios = {
        name: ratio
        for name, ratio in comparisons.daily_vs_partial_columns().items()
        if name.endswith("_div")
    }
    return partial_join(spark, data_dir).withColumns(ratios).select(SITE, DATE, *ratios)


def last_month_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortfall in month-to-date users versus a month earlier, where that date also has daily metrics."""
    return _load_last_month_comparison(spark, data_dir).select(
        SITE, DATE, "partial_today_vs_lastmonth"
    )


def last_month_gap_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide month-to-date users by the shortfall from ``last_month_gap``."""
    return _load_last_month_comparison(spark, data_dir).select(
        SITE, DATE, "partial_today_vs_lastmonth_ratio"
    )


def target_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add training labels to each daily row: the month's total users and their month-over-month change."""
    return monthly.attach_labels(
        daily_month_key(spark, data_dir), monthly_totals(spark, data_dir)
    )


def score_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily estimates as the site's anchor plus the two-input change model's prediction."""
    inputs = load_two_feeds(spark, data_dir)
    model = load_stored_model(spark, data_dir, "change_basic")
    return estimate_changes(
        inputs, model, monthly.get_latest_anchors(inputs.monthly)
    ).days.drop(MONTH)


def score_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily estimates by scaling the level model's prediction."""
    return estimate_levels(
        load_two_feeds(spark, data_dir),
        load_stored_model(spark, data_dir, "level_basic"),
    ).days.drop(MONTH)


def first_rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first daily totals per site and month, covering the days used for the monthly estimate."""
    return summaries.get_first_rows_per_month(daily_sums(spark, data_dir))


def publish_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that today's run would write to the two estimate tables (dry run)."""
    result = estimate_run(
        load_three_feeds(spark, data_dir),
        load_stored_model(spark, data_dir, "change_full"),
        TODAYS_RUN,
    )
    return published_rows(result.estimates)


def _load_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "audience_daily")


def _convert_export_lines(
    spark: SparkSession,
    data_dir: str,
    convert: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    lines_df = convert(extract_export_fields(table(spark, data_dir, "export_files")))
    return lines_df.select(
        "file_id",
        "line_no",
        SITE,
        *columns,
        F.coalesce("layout_fault", "fault").alias("fault"),
    )


def _build_date_features(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.select(SITE, DATE).dropna().distinct().withColumns(dict(columns))


def _compute_rolling_stats(
    spark: SparkSession,
    data_dir: str,
    name: str,
    sizes: Sequence[int],
    statistic: Callable[[str, int], WindowFeature],
) -> DataFrame:
    window_features = {
        name.format(metric, size): statistic(metric, size)
        for metric in WINDOWED_METRICS
        for size in sizes
    }
    return add_window_features(
        roll_up(_load_daily_feed(spark, data_dir)), window_features
    ).select(SITE, DATE, *window_features)


def _load_last_month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_with_last_month(
        _load_daily_feed(spark, data_dir),
        table(spark, data_dir, "audience_partial"),
        SnapshotLookup.DAILY,
    )
