"""Month-to-date tracking reports per site and day. They need no median from the rollup, so they use the cheaper one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions import trailing
from monthcast.operators import comparisons
from monthcast.operators.comparisons import SnapshotLookup
from monthcast.operators.monthly import (
    LABELS,
    LAGS,
    attach_lags_and_labels,
    get_last_month_totals,
    monthly_totals,
)
from monthcast.operators.rollup import compute_daily_totals, roll_up_users_both_feeds
from monthcast.operators.stacking import union_with_label
from monthcast.operators.windows import add_window_features, running_totals
from monthcast.schemas import DATE, FEED, MONTH, SITE


def compute_month_tracking(daily_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Return daily metrics and running totals, with the previous three months' totals and their trend."""
    metrics = ("users", "sessions")
    features_df = add_window_features(
        attach_lags_and_labels(
            compute_daily_totals(daily_df, metrics), monthly_totals(monthly_df)
        ),
        running_totals(metrics),
    )
    daily_columns = [
        name for name in features_df.columns if name not in (*LAGS, *LABELS)
    ]
    return features_df.select(*daily_columns, *LAGS).withColumns(
        comparisons.monthly_trend_columns()
    )


def compute_month_progress(
    partial_df: DataFrame, monthly_df: DataFrame, *, keep_infinity: bool = False
) -> DataFrame:
    """Compute each snapshot's users as a share of last month's total."""
    snapshots_df = compute_daily_totals(partial_df).join(
        get_last_month_totals(monthly_df), [SITE, MONTH], "left"
    )
    users_df = snapshots_df.selectExpr(SITE, DATE, "users AS users_partial", "Users_d1")
    return users_df.withColumns(
        comparisons.last_month_share_columns(keep_infinity=keep_infinity)
    )


def compare_with_last_month(
    daily_df: DataFrame, partial_df: DataFrame, lookup: SnapshotLookup
) -> DataFrame:
    """Compare month-to-date users with the same day last month, for each day that has daily metrics."""
    rollup_df = roll_up_users_both_feeds(
        union_with_label(FEED, {"daily": daily_df, "partial": partial_df})
    )
    with_previous_df = comparisons.attach_previous_partial(rollup_df, lookup).filter(
        "users IS NOT NULL"
    )
    return with_previous_df.drop(MONTH, "users").withColumns(
        comparisons.last_month_gap_columns()
    )


def find_spikes(daily_df: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return days whose users are above or below a positive seven-row rolling median by more than ``factor`` times."""
    median_name = "users_median_window_7D"
    users, median = F.col("users"), F.col(median_name)
    direction = F.when(users > median * factor, "up").when(
        users < median / factor, "down"
    )
    with_median_df = add_window_features(
        compute_daily_totals(daily_df), {median_name: trailing.median("users", 7)}
    )
    flagged_df = with_median_df.select(
        SITE, DATE, users, median, F.when(median > 0, direction).alias("direction")
    )
    return flagged_df.filter("direction IS NOT NULL")
