"""Incremental refresh of a stored two-input feature table."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.calendar import timestamp_ntz_literal, month_key
from monthcast.operators.monthly import LAGS, monthly_totals
from monthcast.operators.origins import filter_usable_rows
from monthcast.operators.rollup import finalize_aggregates, pre_aggregate
from monthcast.partitioning import compute_num_partitions
from monthcast.plans.features import (
    TWO_INPUT_FEATURES,
    build_features,
    derive_features,
    build_timeline_from_rollup,
)
from monthcast.schemas import BY_SITE, DATE, LOADED_AT, MONTH, PORTAL, SITE
from monthcast.sinks.parquet_table import BY_MONTH, ParquetTable
from monthcast.sources.feeds import Feeds
from monthcast.storage import Location, materialize

_SITE_MONTH_KEYS = [SITE, MONTH]


def store_features(
    feeds: Feeds, location: Location, *, loaded_before: datetime
) -> ParquetTable:
    """Write the two-input features for rows loaded before ``loaded_before`` as a baseline for incremental refreshes."""
    baseline_feeds = Feeds(daily=feeds.daily, monthly=feeds.monthly).map(
        lambda _, df: df.filter(F.col(LOADED_AT) < timestamp_ntz_literal(loaded_before))
    )
    return ParquetTable.copy_of(
        build_features(baseline_feeds), location, BY_MONTH, rebalance=False
    )


def refresh_features(
    table: ParquetTable, feeds: Feeds, *, loaded_since: datetime
) -> DataFrame:
    """Recompute and upsert the site-months affected by rows loaded at or after ``loaded_since``.

    Returns the refreshed rows, with ``is_new`` flagging days that were not already in the table.
    """
    affected_df = materialize(affected_months(feeds, loaded_since), "affected-months")
    date_ranges = (
        affected_df.select("month_start", F.last_day("month_start"))
        .distinct()
        .collect()
    )
    daily_df = feeds.daily.filter(
        reduce(
            or_, (F.col(DATE).between(*bounds) for bounds in date_ranges), F.lit(False)
        )
    )
    num_partitions = compute_num_partitions(filter_usable_rows(daily_df))
    # Pre-aggregate before the join to avoid skew from large sites. A small key set is applied at the scan anyway.
    pre_aggregated_df = pre_aggregate(daily_df, BY_SITE, [PORTAL]).withColumn(
        MONTH, month_key(DATE)
    )
    rollup_df = finalize_aggregates(
        pre_aggregated_df.join(affected_df, _SITE_MONTH_KEYS, "left_semi"),
        BY_SITE,
        [PORTAL],
        num_partitions,
    )
    totals_df = monthly_totals(feeds.monthly).join(
        affected_df.select(SITE).distinct(), SITE, "left_semi"
    )
    features_df = derive_features(
        build_timeline_from_rollup(rollup_df, totals_df, partitions=num_partitions),
        TWO_INPUT_FEATURES,
    )

    # A per-month bitmask of days lets both joins below use the same keys, so the wide rows are shuffled at most once.
    day_bitmask = F.expr(f"bit_or(shiftleft(1L, day({DATE}))) AS stored_days")
    existing_days_df = (
        table.read_matching(affected_df, _SITE_MONTH_KEYS)
        .groupBy(*_SITE_MONTH_KEYS)
        .agg(day_bitmask)
    )
    table.upsert(features_df, _SITE_MONTH_KEYS, rebalance=False)
    refreshed_df = table.read_matching(affected_df, _SITE_MONTH_KEYS).join(
        existing_days_df, _SITE_MONTH_KEYS, "left"
    )
    return refreshed_df.selectExpr(
        *features_df.columns,
        f"getbit(coalesce(stored_days, 0L), day({DATE})) = 0 AS is_new",
    )


def affected_months(feeds: Feeds, loaded_since: datetime) -> DataFrame:
    """Return the site-months to recompute: those with new daily rows, and those that use a new monthly row as a lag."""

    def get_offset_months(df: DataFrame, offsets: list[int]) -> DataFrame:
        new_rows_df = filter_usable_rows(df).filter(
            F.col(LOADED_AT) >= timestamp_ntz_literal(loaded_since)
        )
        month_starts = F.array(
            *(F.add_months(F.trunc(DATE, "month"), offset) for offset in offsets)
        )
        return new_rows_df.select(SITE, F.explode(month_starts).alias("month_start"))

    site_months_df = (
        get_offset_months(feeds.daily, [0])
        .union(get_offset_months(feeds.monthly, list(LAGS.values())))
        .distinct()
    )
    return site_months_df.withColumn(MONTH, month_key("month_start"))
