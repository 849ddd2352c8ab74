"""High-level entry point for computing month-end estimates from measurement tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from monthcast.models.scoring import Model
from monthcast.operators.monthly import get_latest_anchors
from monthcast.plans.estimates import (
    Estimates,
    estimate_changes,
    find_series_without_anchor,
)
from monthcast.plans.features import DEFAULT_OPTIONS, FeatureOptions
from monthcast.reporting import report_issues
from monthcast.sources.feeds import Feeds
from monthcast.storage import materialize


@dataclass(frozen=True)
class MonthEndEstimates(Estimates):
    """Estimates, plus the keys of the sites that were skipped because they have no anchor."""

    without_anchor: DataFrame


def estimate_month_end(
    *,
    daily: DataFrame,
    monthly: DataFrame,
    partial: DataFrame | None = None,
    model: Model,
    anchors: DataFrame | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> MonthEndEstimates:
    """Estimate every month of every site with a change model, and report the sites that have no anchor.

    ``anchors`` holds one ``anchor`` per site, applied to all of that site's months. It defaults to the user count from
    the site's latest monthly rows.
    """
    feeds = Feeds(daily=daily, monthly=monthly, partial=partial)
    if anchors is None:
        anchors = get_latest_anchors(monthly, options.keys, options.origins)
    anchors = materialize(anchors.filter("anchor IS NOT NULL"), "anchors")
    estimates = estimate_changes(feeds, model, anchors, options)
    missing_anchor_df = report_issues(
        find_series_without_anchor(feeds, anchors, options), "sites without an anchor"
    )
    return MonthEndEstimates(estimates.days, estimates.keys, missing_anchor_df)
