"""Queries for rollups, comparisons, and the feature and training tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.calendar import (
    calendar_columns,
    fraction_of_month,
    month_key,
    month_key_to_index,
    shift_month_key,
)
from monthcast.jobs.refresh import refresh_features, store_features
from monthcast.operators import monthly
from monthcast.operators.comparisons import SnapshotLookup, daily_vs_partial_columns
from monthcast.operators.keys import add_suffix
from monthcast.operators.rollup import PARTIAL_SUFFIX, roll_up, roll_up_both_feeds
from monthcast.plans.extract import extract
from monthcast.plans.features import (
    FeatureOptions,
    build_features,
    build_training_table,
    build_window_features,
)
from monthcast.queries.common import (
    OPEN_MONTH,
    TODAYS_RUN,
    table,
    load_three_feeds,
    load_two_feeds,
)
from monthcast.reporting import report_summary
from monthcast.reports import tracking
from monthcast.reports.feeds import audit_origin_filter
from monthcast.schemas import DATE, FEED, MONTH, ORIGIN, SECTIONS, SITE
from monthcast.storage import make_work_folder_path


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 92 features per site and day from the daily, monthly and month-to-date feeds."""
    return build_features(load_three_feeds(spark, data_dir))


def feature_table_two_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 38 features per site and day that do not require the month-to-date feed."""
    feeds = load_two_feeds(spark, data_dir)
    row_counts_df = audit_origin_filter(feeds, keys=()).select(
        FEED, "raw_rows", "kept_rows"
    )
    report_summary(row_counts_df, "Rows before and after the origin filter")
    return build_features(feeds)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 92 features, labelled with monthly users and their change from the previous month."""
    return build_training_table(load_three_feeds(spark, data_dir))


def training_table_two_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 38 features, labelled with monthly users and their change from the previous month."""
    return build_training_table(load_two_feeds(spark, data_dir))


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the two-input features as of 2024-04-01, refresh them incrementally, and return the rewritten rows."""
    feeds = load_two_feeds(spark, data_dir)
    cutoff = datetime(2024, 4, 1)
    stored_table = store_features(
        feeds, make_work_folder_path(spark, "features"), loaded_before=cutoff
    )
    return refresh_features(stored_table, feeds, loaded_since=cutoff)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's daily metrics across all sections."""
    return roll_up(table(spark, data_dir, "audience_daily"), origins=SECTIONS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month keys and day-of-week and day-of-month features for each site and date in the daily feed."""
    dates_df = (
        table(spark, data_dir, "audience_daily").select(SITE, DATE).dropna().distinct()
    )
    calendar_cols = calendar_columns(DATE)
    return dates_df.withColumn(MONTH, month_key(DATE)).withColumns(
        {
            **{
                f"{MONTH}_{months}": shift_month_key(F.col(MONTH), months)
                for months in monthly.LAGS.values()
            },
            "frac_of_month": calendar_cols.pop("frac_of_month"),
            "true_frac_of_month": fraction_of_month(DATE, true_length=True),
            **calendar_cols,
        }
    )


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 window features, treating each site and section as a separate series."""
    section_options = FeatureOptions(keys=(SITE, ORIGIN), origins=SECTIONS)
    return build_window_features(
        table(spark, data_dir, "audience_daily"), section_options
    ).drop("origens")


def window_features_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-to-date metrics and their window features for every day with a snapshot."""
    features_df = build_window_features(table(spark, data_dir, "audience_partial"))
    return add_suffix(features_df, PARTIAL_SUFFIX, keep=(SITE, MONTH, DATE))


def daily_vs_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's metrics with the same day's snapshot, across all sections."""
    feeds = load_three_feeds(spark, data_dir)
    daily_df = roll_up_both_feeds(feeds.daily, feeds.partial, origins=SECTIONS).filter(
        "users IS NOT NULL"
    )
    comparison_cols = daily_vs_partial_columns()
    return daily_df.withColumns(comparison_cols).select(SITE, DATE, *comparison_cols)


def same_day_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-to-date users with the snapshot from one month earlier."""
    feeds = load_three_feeds(spark, data_dir)
    return tracking.compare_with_last_month(
        feeds.daily, feeds.partial, SnapshotLookup.PARTIAL
    )


def month_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date users as a share of the previous month's total, keeping infinite values."""
    feeds = load_three_feeds(spark, data_dir)
    return tracking.compute_month_progress(
        feeds.partial, feeds.monthly, keep_infinity=True
    )


def month_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's running totals with the previous three months."""
    feeds = load_two_feeds(spark, data_dir)
    return tracking.compute_month_tracking(feeds.daily, feeds.monthly)


def monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's monthly users, and their change from the previous month that has any."""
    return monthly.monthly_targets(
        monthly.monthly_totals(table(spark, data_dir, "audience_monthly"))
    )


def latest_month_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's anchor (latest monthly users) for the current run, and its age in months."""
    anchors_df = monthly.get_latest_measurement(
        extract(load_two_feeds(spark, data_dir), TODAYS_RUN).monthly
    )
    return anchors_df.withColumn(
        "months_old",
        month_key_to_index(F.lit(OPEN_MONTH)) - month_key_to_index(month_key(DATE)),
    )
