"""Estimates of each month's final user count, computed from the feeds and a model.

A *change* model predicts the difference between the month's total and an anchor (baseline) value. A *level* model
predicts the total directly, possibly scaled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.models.scoring import (
    CHANGE,
    PREDICTION,
    Model,
    resolve_level_scale,
    require_features,
    require_label,
    score,
)
from monthcast.operators.origins import filter_usable_rows
from monthcast.operators.summaries import (
    FIRST_WEEK_ROWS,
    compute_combined_summaries,
    compute_first_week_average,
    get_latest_month_rows,
)
from monthcast.operators.windows import month_to_date_window
from monthcast.plans.features import (
    DEFAULT_OPTIONS,
    FeatureOptions,
    build_timeline,
    derive_features,
    get_feature_names,
)
from monthcast.schemas import DATE, MONTH
from monthcast.sources.feeds import Feeds


@dataclass(frozen=True)
class Estimates:
    """Monthly and daily views of ``days``, which holds the keys, month, date and ``estimate`` of each day with features."""

    days: DataFrame
    keys: Sequence[str]

    @property
    def monthly(self) -> DataFrame:
        """One integer estimate per series and month: the mean of the month's first seven daily estimates."""
        return compute_first_week_average(self.days, self.keys).select(
            *self.keys, MONTH, "estimate"
        )

    @property
    def daily(self) -> DataFrame:
        """The daily estimates for each series' latest month."""
        return get_latest_month_rows(self.days, self.keys).select(
            *self.keys, DATE, "estimate"
        )

    @property
    def combined(self) -> DataFrame:
        """The monthly and daily estimates computed in a single pass, as keys, ``grain``, ``ukey`` and ``estimate``."""
        return compute_combined_summaries(self.days, self.keys)


def estimate_changes(
    feeds: Feeds,
    model: Model,
    anchors_df: DataFrame,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> Estimates:
    """Estimate with a change model. ``anchors_df`` has one ``anchor`` per series; series without one are dropped."""
    timeline_df = build_timeline(feeds, options)
    return Estimates(
        score_from_anchors(
            timeline_df, get_feature_names(feeds), model, anchors_df, options
        ),
        options.keys,
    )


def estimate_levels(
    feeds: Feeds,
    model: Model,
    scale: float | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> Estimates:
    """Estimate with a level model, which needs no anchor. See ``resolve_level_scale`` for how predictions are scaled."""
    scale = resolve_level_scale(model, scale)
    timeline_df = build_timeline(feeds, options)
    scored_df = score_timeline(timeline_df, get_feature_names(feeds), model, options)
    return Estimates(
        scored_df.withColumn("estimate", F.col(PREDICTION) * scale).drop(PREDICTION),
        options.keys,
    )


def score_history(
    feeds: Feeds, model: Model, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Score every day with a change model, using the previous calendar month's total as the anchor."""
    require_label(model, CHANGE)
    scored_df = score_timeline(
        build_timeline(feeds, options),
        get_feature_names(feeds),
        model,
        options,
        keep=["Users_d1"],
    )
    return scored_df.withColumn("estimate", F.col("Users_d1") + F.col(PREDICTION))


def score_timeline(
    timeline_df: DataFrame,
    available_features: Sequence[str],
    model: Model,
    options: FeatureOptions,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each day's keys, month, date, ``keep`` columns and prediction. Only the required features are built."""
    require_features(model, available_features)
    features_df = derive_features(
        timeline_df, list(dict.fromkeys([*model.feature_names, *keep])), options
    )
    return score(features_df, model).select(
        *options.keys, MONTH, DATE, *keep, PREDICTION
    )


def score_from_anchors(
    timeline_df: DataFrame,
    available_features: Sequence[str],
    model: Model,
    anchors_df: DataFrame,
    options: FeatureOptions,
) -> DataFrame:
    """Return the keys, month, date and ``estimate`` (anchor plus prediction). Series without an anchor are skipped."""
    require_label(model, CHANGE)
    anchored_df = timeline_df.join(
        anchors_df.select(*options.keys, "anchor"), list(options.keys)
    )
    scored_df = score_timeline(
        anchored_df, available_features, model, options, keep=["anchor"]
    )
    return scored_df.selectExpr(
        *options.keys, MONTH, DATE, f"anchor + {PREDICTION} AS estimate"
    )


def find_series_without_anchor(
    feeds: Feeds, anchors_df: DataFrame, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the keys of series that have usable daily rows but no anchor, which ``estimate_changes`` drops."""
    series_df = (
        filter_usable_rows(feeds.daily, options.origins)
        .select(*options.keys)
        .distinct()
    )
    return series_df.join(anchors_df, list(options.keys), "left_anti")


def filter_first_weeks(timeline_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Truncate each month to its first seven days with daily metrics, which is enough to evaluate monthly estimates."""
    in_first_week = F.count("users").over(month_to_date_window(keys)) <= FIRST_WEEK_ROWS
    return (
        timeline_df.withColumn("needed", in_first_week).filter("needed").drop("needed")
    )
