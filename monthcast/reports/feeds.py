"""Data quality reports for the measurement feeds: origin filter losses, gaps, duplicates and reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.arithmetic import approximate_quantiles, hll_sketch
from monthcast.functions.calendar import month_key
from monthcast.operators.keys import pair_strictly, repeated_keys
from monthcast.operators.origins import (
    normalize_origins,
    matches_origin_loosely,
    filter_usable_rows,
)
from monthcast.operators.rollup import PARTIAL_SUFFIX, compute_daily_totals
from monthcast.operators.stacking import union_with_label
from monthcast.operators.windows import month_window
from monthcast.schemas import BY_SITE, DATE, FEED, MONTH, ORIGIN, PORTAL, SITE, VIEW
from monthcast.sources.feeds import Feeds

VIEW_JOIN_KEY = (SITE, VIEW, DATE)


def audit_origin_filter(
    feeds: Feeds, origin: str = PORTAL, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Count rows per feed and ``keys``: total, kept, dropped only for a misspelled origin, and kept with no date."""
    is_exact_match = F.col(ORIGIN) == origin
    return (
        feeds.stacked()
        .groupBy(FEED, *keys)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_exact_match).alias("kept_rows"),
            F.count_if(~is_exact_match & matches_origin_loosely(origin)).alias(
                "misspelled_rows"
            ),
            F.count_if(is_exact_match & F.col(DATE).isNull()).alias("undated_rows"),
        )
    )


def join_daily_with_partial(daily_df: DataFrame, partial_df: DataFrame) -> DataFrame:
    """Join raw daily rows to their view's same-day snapshot. Fails on duplicates; see ``find_duplicate_join_keys``."""
    return pair_strictly(
        filter_usable_rows(daily_df),
        filter_usable_rows(partial_df),
        VIEW_JOIN_KEY,
        PARTIAL_SUFFIX,
    )


def find_duplicate_join_keys(daily_df: DataFrame, partial_df: DataFrame) -> DataFrame:
    """Return the join keys that are duplicated in either feed, and the ``side`` with the duplicates."""
    duplicates_df = repeated_keys(
        {
            "daily": filter_usable_rows(daily_df),
            "partial": filter_usable_rows(partial_df),
        },
        VIEW_JOIN_KEY,
    )
    side = (
        F.when(F.col("partial_rows") <= 1, "daily")
        .when(F.col("daily_rows") <= 1, "partial")
        .otherwise("both")
    )
    return duplicates_df.withColumn("side", side)


def find_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each range of missing dates between two observed dates, per feed and site."""
    dates_df = (
        filter_usable_rows(union_with_label(FEED, feeds))
        .select(FEED, SITE, DATE)
        .distinct()
    )
    lagged_df = dates_df.withColumn(
        "before", F.lag(DATE).over(Window.partitionBy(FEED, SITE).orderBy(DATE))
    )
    return lagged_df.select(
        FEED,
        SITE,
        F.date_add("before", 1).alias("gap_start"),
        F.date_sub(DATE, 1).alias("gap_end"),
        (F.datediff(DATE, "before") - 1).alias("gap_days"),
    ).filter("gap_days > 0")


def reconcile_feeds(feeds: Feeds) -> DataFrame:
    """Reconcile daily sessions and the last snapshot with each site's monthly totals, and count snapshot decreases."""
    totals_df = compute_daily_totals(
        feeds.stacked(), ("users", "sessions"), [SITE, FEED]
    ).repartition(SITE, MONTH)
    flagged_df = totals_df.withColumn(
        "fell", F.col("users") < F.lag("users").over(month_window([SITE, FEED]))
    )
    summary_df = flagged_df.groupBy(SITE, MONTH).agg(
        F.expr(f"sum(sessions) FILTER (WHERE {FEED} = 'daily') AS daily_sessions"),
        F.expr(f"sum(sessions) FILTER (WHERE {FEED} = 'monthly') AS monthly_sessions"),
        F.expr(f"sum(users) FILTER (WHERE {FEED} = 'monthly') AS monthly_users"),
        F.expr(
            f"max_by(users, {DATE}) FILTER (WHERE {FEED} = 'partial') AS last_partial_users"
        ),
        F.expr(f"count_if(fell AND {FEED} = 'partial') AS partial_drops"),
    )
    gap_exprs = (
        "monthly_sessions - daily_sessions AS sessions_gap",
        "monthly_users - last_partial_users AS users_gap",
    )
    return summary_df.selectExpr(
        "* EXCEPT (partial_drops)", *gap_exprs, "partial_drops"
    )


def approximate_coverage(feeds: Feeds) -> DataFrame:
    """Return the row count and approximate distinct counts of sites, views and origin spellings per feed and month."""
    # HLL sketches ignore empty strings, so hash the origin to count the empty string as a spelling too.
    sketch_inputs = {
        "site_count": SITE,
        "view_count": VIEW,
        "origens": F.when(F.col(ORIGIN).isNotNull(), F.xxhash64(ORIGIN)),
    }
    distinct_counts = (
        F.hll_sketch_estimate(hll_sketch(column)).alias(name)
        for name, column in sketch_inputs.items()
    )
    grouped = (
        feeds.stacked()
        .filter(f"{DATE} IS NOT NULL")
        .groupBy(FEED, month_key(DATE).alias(MONTH))
    )
    return grouped.agg(F.count("*").alias("row_count"), *distinct_counts)


def approximate_session_quantiles(daily_df: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 of sessions per row, by origin and month across all sites."""
    normalized_df = normalize_origins(daily_df.dropna(subset=[DATE, "sessions"]))
    grouped = normalized_df.groupBy(ORIGIN, month_key(DATE).alias(MONTH))
    return grouped.agg(
        F.count("*").alias("row_count"),
        *approximate_quantiles("sessions", (50, 90, 99)),
    )
