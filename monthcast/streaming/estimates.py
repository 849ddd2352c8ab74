"""Streaming job that updates estimates as measurements arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.calendar import day_key, month_key, shift_month_key
from monthcast.models.scoring import Model, require_features
from monthcast.operators.monthly import get_latest_anchors, monthly_totals
from monthcast.operators.origins import filter_usable_rows
from monthcast.operators.rollup import (
    PARTIAL_AGG_SCHEMA,
    merge_tallies,
    finalize_both_feeds,
    pre_aggregate_both_feeds,
)
from monthcast.operators.stacking import union_with_label
from monthcast.operators.summaries import (
    compute_first_week_average,
    get_latest_month_rows,
)
from monthcast.plans.estimates import score_from_anchors
from monthcast.plans.features import (
    DEFAULT_OPTIONS,
    THREE_INPUT_FEATURES,
    build_timeline_from_rollup,
)
from monthcast.schemas import BY_SITE, DATE, FEED, MONTH, PORTAL, SITE
from monthcast.sinks.parquet_table import BY_MONTH, Batch, ParquetTable
from monthcast.storage import Location, materialize
from monthcast.streaming.job import StreamJob

_SITE_MONTH_KEYS = [SITE, MONTH]
_HISTOGRAM_KEYS = [SITE, MONTH, "is_partial"]


class LiveEstimates(StreamJob):
    """Recomputes a site's current-month estimates whenever new rows arrive for that site.

    The input stream is the union of the daily and month-to-date feeds; the monthly feed is aggregated once, at
    initialization. A site's current month is the latest month for which it has daily rows.
    """

    def __init__(self, folder: Location, monthly: DataFrame, model: Model):
        super().__init__(folder)
        require_features(model, THREE_INPUT_FEATURES)
        self.model = model
        self.totals = materialize(monthly_totals(monthly), "monthly-totals")
        self.anchors = materialize(get_latest_anchors(monthly), "anchors")
        key_schema = "site_id bigint, aniomes int"
        state_schema = f"{key_schema}, is_partial boolean, {PARTIAL_AGG_SCHEMA}"
        self.tallies = ParquetTable.create(folder / "tallies", state_schema, BY_MONTH)
        self.current_months = ParquetTable.create(folder / "current_months", key_schema)
        self.days = ParquetTable.create(
            folder / "days",
            f"{key_schema}, fechafiltro date, estimate double",
            BY_MONTH,
        )
        self.months = ParquetTable.create(
            folder / "months", f"{key_schema}, estimate bigint", f"{MONTH} div 100"
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        valid_df = filter_usable_rows(df).withColumn(MONTH, month_key(DATE))
        partial_aggs = pre_aggregate_both_feeds(valid_df, _SITE_MONTH_KEYS, [PORTAL])
        merge_aggs = partial(merge_tallies, keys=_HISTOGRAM_KEYS)
        self.tallies.upsert(
            partial_aggs, [*_HISTOGRAM_KEYS, DATE], combine=merge_aggs, batch=batch
        )

        daily_feed_months = valid_df.select(
            SITE, F.when(F.col(FEED) == "daily", F.col(MONTH)).alias(MONTH)
        )
        self.current_months.upsert(
            _get_latest_month(daily_feed_months),
            BY_SITE,
            combine=_get_latest_month,
            batch=batch,
        )

        self.days.upsert(
            self._estimate(self.current_months.last_written()),
            _SITE_MONTH_KEYS,
            batch=batch,
        )
        averages = compute_first_week_average(self.days.last_written()).select(
            *_SITE_MONTH_KEYS, "estimate"
        )
        self.months.upsert(averages, _SITE_MONTH_KEYS, batch=batch)

    def result(self) -> DataFrame:
        """Return ``grain``, ``ukey`` and ``estimate`` for each site's current month. The tables retain earlier months."""
        estimates_by_grain = {
            "day": self.days.read().withColumn("ukey", day_key(DATE)),
            "month": self.months.read().withColumn("ukey", F.col(MONTH).cast("string")),
        }
        current = union_with_label("grain", estimates_by_grain).join(
            self.current_months.read(), _SITE_MONTH_KEYS, "left_semi"
        )
        return current.select(SITE, "grain", "ukey", "estimate")

    def _estimate(self, site_months: DataFrame) -> DataFrame:
        """Score the given site-months. Their features also depend on the previous month's snapshots."""
        required_months = site_months.union(
            site_months.withColumn(MONTH, shift_month_key(F.col(MONTH), -1))
        )
        daily_rollup = finalize_both_feeds(
            self.tallies.read_matching(required_months, _SITE_MONTH_KEYS),
            BY_SITE,
            [PORTAL],
        )
        totals, anchors = (
            df.join(site_months.select(SITE), SITE, "left_semi")
            for df in (self.totals, self.anchors)
        )
        timeline = get_latest_month_rows(
            build_timeline_from_rollup(daily_rollup, totals)
        )
        return score_from_anchors(
            timeline, THREE_INPUT_FEATURES, self.model, anchors, DEFAULT_OPTIONS
        )


def _get_latest_month(site_months: DataFrame) -> DataFrame:
    return site_months.groupBy(SITE).agg(F.max(MONTH).alias(MONTH))
