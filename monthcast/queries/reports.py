"""Reports on the feeds and on the published estimates."""

from pyspark.sql import DataFrame, SparkSession

from monthcast.queries.common import OPEN_MONTH, table, load_three_feeds
from monthcast.reports import accuracy, feeds, lateness, outlook, tracking


def origin_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feed and site before and after the origin filter."""
    return feeds.audit_origin_filter(load_three_feeds(spark, data_dir))


def partial_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (site, view, date) keys that prevent a one-to-one join of the raw daily and month-to-date feeds."""
    inputs = load_three_feeds(spark, data_dir)
    return feeds.find_duplicate_join_keys(inputs.daily, inputs.partial)


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in the daily and month-to-date feeds."""
    inputs = load_three_feeds(spark, data_dir)
    return feeds.find_gaps({"daily": inputs.daily, "partial": inputs.partial})


def input_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three feeds by site and month."""
    return feeds.reconcile_feeds(load_three_feeds(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of sites, views and raw origin values per feed and month."""
    return feeds.approximate_coverage(load_three_feeds(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily sessions per section and month."""
    return feeds.approximate_session_quantiles(table(spark, data_dir, "audience_daily"))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where the user count is more than twice or less than half its rolling median."""
    return tracking.find_spikes(table(spark, data_dir, "audience_daily"))


def morning_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative users and the anchor as of each morning's run, alongside the final cumulative users."""
    inputs = load_three_feeds(spark, data_dir)
    return lateness.replay_morning_runs(inputs.daily, inputs.monthly)


def stale_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published monthly estimates that do not reflect late-arriving daily rows."""
    published_df = table(spark, data_dir, "estimate_monthly")
    return lateness.find_stale_estimates(
        published_df, table(spark, data_dir, "audience_daily")
    )


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics for each site's published monthly estimates."""
    return accuracy.compute_accuracy_by_site(
        *_load_estimates_and_actuals(spark, data_dir, "estimate_monthly"), OPEN_MONTH
    )


def error_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative error of published daily estimates by day of month."""
    return accuracy.compute_errors_by_day(
        *_load_estimates_and_actuals(spark, data_dir, "estimate_daily"), OPEN_MONTH
    )


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 80% error bands by day of month from historical errors."""
    return accuracy.compute_error_bands(
        *_load_estimates_and_actuals(spark, data_dir, "estimate_daily"), OPEN_MONTH
    )


def market_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published monthly estimates by market and compare them with the previous month's actuals."""
    changes_df = outlook.compute_expected_changes(
        *_load_estimates_and_actuals(spark, data_dir, "estimate_monthly")
    )
    return outlook.aggregate_outlook_by_market(
        changes_df,
        table(spark, data_dir, "sites"),
        table(spark, data_dir, "market_codes"),
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten expected gains and top ten expected losses per month."""
    return outlook.find_top_movers(
        outlook.compute_expected_changes(
            *_load_estimates_and_actuals(spark, data_dir, "estimate_monthly")
        )
    )


def _load_estimates_and_actuals(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, name), table(spark, data_dir, "audience_monthly")
