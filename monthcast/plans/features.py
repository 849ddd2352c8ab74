"""Build the feature tables, with one row per series and day that has daily metrics.

The build has two steps. ``build_timeline`` performs all shuffles on narrow rows and leaves them partitioned by
series. ``derive_features`` then adds the feature columns without another shuffle. Models look up features by name, so
the names, including their inconsistent casing, are part of the interface.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from monthcast.functions import trailing
from monthcast.functions.calendar import calendar_columns
from monthcast.functions.trailing import WindowFeature
from monthcast.operators import comparisons
from monthcast.operators.comparisons import SnapshotLookup
from monthcast.operators.monthly import (
    LABELS,
    LAGS,
    attach_lags_and_labels,
    monthly_totals,
)
from monthcast.operators.origins import filter_usable_rows
from monthcast.operators.rollup import (
    METRICS,
    PARTIAL_SUFFIX,
    finalize_both_feeds,
    roll_up,
    finalize_aggregates,
    pre_aggregate,
    pre_aggregate_both_feeds,
)
from monthcast.operators.stacking import union_with_label
from monthcast.operators.windows import add_window_features, running_totals
from monthcast.partitioning import repartition_by_keys, compute_num_partitions
from monthcast.schemas import BY_SITE, DATE, FEED, MONTH, PORTAL
from monthcast.sources.feeds import Feeds

WINDOWED_METRICS = ("users", "sessions", "sessions_median", "pageviews")
DIFFERENCE_LAGS = (7, 3, 1)
WINDOW_SIZES = (7, 3)


@dataclass(frozen=True, kw_only=True)
class FeatureOptions:
    """Options for building features. A model must be scored with the same options it was trained with."""

    keys: Sequence[str] = BY_SITE
    origins: Sequence[str] = (PORTAL,)
    lookup: SnapshotLookup = SnapshotLookup.DAILY
    true_month_length: bool = False
    keep_infinity: bool = False


DEFAULT_OPTIONS = FeatureOptions()


def window_statistics(
    metrics: Sequence[str] = WINDOWED_METRICS,
    suffix: str = "",
    *,
    keep_infinity: bool = False,
) -> dict[str, WindowFeature]:
    """Return the seven window features for each metric in the three-input table."""
    statistics = {}
    for metric in metrics:
        column = metric + suffix
        for lag in DIFFERENCE_LAGS:
            statistics[f"{metric}_diff_{lag}d"] = trailing.difference(column, lag)
        for size in WINDOW_SIZES:
            statistics[f"{metric}_median_window_{size}D"] = trailing.median(
                column, size
            )
            statistics[f"{metric}_cv_window_{size}D"] = trailing.variation(
                column, size, keep_infinity=keep_infinity
            )
    return {name + suffix: statistic for name, statistic in statistics.items()}


def two_input_statistics(*, keep_infinity: bool = False) -> dict[str, WindowFeature]:
    """Return the window features of the two-input table.

    Each metric has a single lag difference, and its coefficient of variation requires a complete window.
    """
    statistics = {}
    for size in WINDOW_SIZES:
        for metric in WINDOWED_METRICS:
            statistics.setdefault(f"{metric}_diff", trailing.difference(metric, 3))
            statistics[f"{metric}_median_window{size}D"] = trailing.median(metric, size)
            statistics[f"{metric}_cv_window{size}D"] = trailing.variation(
                metric, size, complete=True, keep_infinity=keep_infinity
            )
    return statistics


_BASE_FEATURES = (
    *METRICS,
    *LAGS,
    "frac_of_month",
    "cum_sum_users",
    "cum_sum_sessions",
    "weekday",
    "month",
    "days_end_month",
)
_TREND_FEATURES = ("delta_d1_d2", "delta_d2_d3", "r_delta_d1_d2", "r_delta_d2_d3")

TWO_INPUT_FEATURES = (*_BASE_FEATURES, *two_input_statistics(), *_TREND_FEATURES)

THREE_INPUT_FEATURES = (
    *_BASE_FEATURES,
    *window_statistics(),
    *_TREND_FEATURES,
    *(metric + PARTIAL_SUFFIX for metric in METRICS),
    *window_statistics(suffix=PARTIAL_SUFFIX),
    *(
        f"{metric}_daily_vs_partial{suffix}"
        for metric in METRICS
        for suffix in ("", "_div")
    ),
    "partial_today_vs_lastmonth",
    "partial_today_vs_lastmonth_ratio",
    "total_m0_vs_parcial",
)


def get_feature_names(feeds: Feeds) -> tuple[str, ...]:
    """Return the feature names available from ``feeds``: 92 with three feeds, or 38 with two."""
    return TWO_INPUT_FEATURES if feeds.partial is None else THREE_INPUT_FEATURES


def build_features(
    feeds: Feeds, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the feature table: keys, month, date and ``get_feature_names(feeds)``. Gaps are not filled."""
    return derive_features(
        build_timeline(feeds, options), get_feature_names(feeds), options
    )


def build_training_table(
    feeds: Feeds, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the feature table with monthly labels. Rows in months without a total are kept with null labels."""
    return derive_features(
        build_timeline(feeds, options), [*get_feature_names(feeds), *LABELS], options
    )


def build_window_features(
    df: DataFrame, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return a single feed's metrics and their 28 window features for every day in the feed."""
    partitions = compute_num_partitions(filter_usable_rows(df, options.origins))
    # Repartition first; otherwise the window's shuffle would also include the statistics' intermediate columns.
    daily_df = repartition_by_keys(
        roll_up(df, options.keys, options.origins, partitions),
        [*options.keys, MONTH],
        partitions,
    )
    return add_window_features(
        daily_df, window_statistics(keep_infinity=options.keep_infinity), options.keys
    )


def build_timeline(
    feeds: Feeds,
    options: FeatureOptions = DEFAULT_OPTIONS,
    *,
    series: DataFrame | None = None,
) -> DataFrame:
    """Build one narrow row per series and day, including all feature inputs that come from other months.

    With a month-to-date feed, days found only in that feed are included with null ``users``. ``series`` optionally
    restricts the output to the given keys. It is joined after pre-aggregation, so that a large site's raw rows do not
    skew the join.

    Usable rows are counted eagerly to size the partitions, so each task can compute its features in memory.
    """
    keys, origins = options.keys, options.origins

    def filter_series(df: DataFrame) -> DataFrame:
        return (
            df
            if series is None
            else df.join(series.select(*keys), list(keys), "left_semi")
        )

    if feeds.partial is None:
        partitions = compute_num_partitions(filter_usable_rows(feeds.daily, origins))
        daily_df = finalize_aggregates(
            filter_series(pre_aggregate(feeds.daily, keys, origins)),
            keys,
            origins,
            partitions,
        )
    else:
        combined_df = union_with_label(
            FEED, {"daily": feeds.daily, "partial": feeds.partial}
        )
        partitions = compute_num_partitions(filter_usable_rows(combined_df, origins))
        daily_df = finalize_both_feeds(
            filter_series(pre_aggregate_both_feeds(combined_df, keys, origins)),
            keys,
            origins,
            partitions,
        )
    return build_timeline_from_rollup(
        daily_df,
        filter_series(monthly_totals(feeds.monthly, keys, origins)),
        options,
        partitions,
    )


def build_timeline_from_rollup(
    daily_df: DataFrame,
    totals_df: DataFrame,
    options: FeatureOptions = DEFAULT_OPTIONS,
    partitions: int = 1,
) -> DataFrame:
    """Build the same timeline as ``build_timeline`` from an existing daily rollup and its ``monthly_totals``."""
    timeline_df = attach_lags_and_labels(daily_df, totals_df, options.keys, partitions)
    if _has_snapshots(daily_df):
        timeline_df = comparisons.attach_previous_partial(
            timeline_df, options.lookup, options.keys
        )
    return timeline_df


def derive_features(
    timeline_df: DataFrame,
    feature_names: Sequence[str],
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Compute the requested two-input or three-input features for the days that have daily metrics.

    Each feature depends only on the current row and earlier rows of the same month. Callers can therefore filter whole
    months, or the end of a month, out of the timeline first without affecting the remaining rows.
    """
    keys = options.keys
    keep_infinity = options.keep_infinity
    df = timeline_df
    columns = calendar_columns(DATE, true_length=options.true_month_length)
    columns |= comparisons.monthly_trend_columns(keep_infinity=keep_infinity)
    if _has_snapshots(timeline_df):
        # Snapshot windows cover every day with a snapshot, including days without daily metrics.
        statistics = _select_statistics(
            window_statistics(suffix=PARTIAL_SUFFIX, keep_infinity=keep_infinity),
            feature_names,
        )
        flagged_df = df.selectExpr("*", "users_partial IS NOT NULL AS has_snapshot")
        df = add_window_features(
            flagged_df, statistics, [*keys, "has_snapshot"]
        ).filter("users IS NOT NULL")
        columns |= comparisons.daily_vs_partial_columns(keep_infinity=keep_infinity)
        columns |= comparisons.last_month_gap_columns(keep_infinity=keep_infinity)
        columns |= comparisons.last_month_share_columns(keep_infinity=keep_infinity)
    statistics = window_statistics(keep_infinity=keep_infinity) | two_input_statistics(
        keep_infinity=keep_infinity
    )
    df = add_window_features(
        df,
        _select_statistics(
            statistics | running_totals(("users", "sessions")), feature_names
        ),
        keys,
    )
    return df.withColumns(columns).selectExpr(*keys, MONTH, DATE, *feature_names)


def _has_snapshots(df: DataFrame) -> bool:
    return "users_partial" in df.columns


def _select_statistics(
    statistics: Mapping[str, WindowFeature], feature_names: Sequence[str]
) -> dict[str, WindowFeature]:
    return {
        name: statistic
        for name, statistic in statistics.items()
        if name in feature_names
    }
