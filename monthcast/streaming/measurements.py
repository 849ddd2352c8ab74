"""Streaming rollups and comparisons. Each converges to its batch equivalent, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators import comparisons
from monthcast.operators.keys import greatest_per_key
from monthcast.operators.monthly import get_last_month_totals
from monthcast.operators.rollup import (
    PARTIAL_AGG_SCHEMA,
    compute_daily_totals,
    merge_tallies,
    roll_up_users_both_feeds,
    finalize_aggregates,
    pre_aggregate,
)
from monthcast.operators.windows import add_window_features, running_totals
from monthcast.plans.features import window_statistics
from monthcast.schemas import (
    BY_SITE,
    DATE,
    LOADED_AT,
    MEASUREMENT_SCHEMA,
    METRICS,
    MONTH,
    ORIGIN,
    SECTIONS,
    SITE,
    VIEW,
)
from monthcast.sinks.parquet_table import (
    BY_MONTH,
    BY_MONTH_OF_DATE,
    Batch,
    ParquetTable,
)
from monthcast.storage import Location, materialize
from monthcast.streaming.job import StreamJob

_SITE_DAY_KEYS = [SITE, DATE]
_SITE_MONTH_KEYS = [SITE, MONTH]
_DAILY_USERS_SCHEMA = "site_id bigint, aniomes int, fechafiltro date, users bigint"


class LatestMeasurements(StreamJob):
    """Deduplicates to the most recently loaded row per view, day and origin, breaking ties by the highest metrics."""

    KEY = (SITE, VIEW, DATE, ORIGIN)

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.table = ParquetTable.create(
            folder / "latest_measurements", MEASUREMENT_SCHEMA, BY_MONTH_OF_DATE
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self.table.upsert(
            self._latest(df.dropna(subset=[DATE, ORIGIN])),
            self.KEY,
            combine=self._latest,
            batch=batch,
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _latest(self, df: DataFrame) -> DataFrame:
        return greatest_per_key(df, self.KEY, [LOADED_AT, *METRICS])


class DailyRollup(StreamJob):
    """Aggregates daily metrics per site. Keeps daily partial aggregates as state to compute the exact median."""

    SCHEMA = (
        "site_id bigint, fechafiltro date, "
        "users bigint, sessions bigint, sessions_median double, pageviews bigint, origens bigint"
    )

    def __init__(self, folder: Location, origins: Sequence[str] = SECTIONS):
        super().__init__(folder)
        self.origins = origins
        self.tallies = ParquetTable.create(
            folder / "tallies",
            f"site_id bigint, {PARTIAL_AGG_SCHEMA}",
            BY_MONTH_OF_DATE,
        )
        self.table = ParquetTable.create(
            folder / "daily_rollup", self.SCHEMA, BY_MONTH_OF_DATE
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        partial_aggs = pre_aggregate(df, BY_SITE, self.origins)
        self.tallies.upsert(
            partial_aggs, _SITE_DAY_KEYS, combine=merge_tallies, batch=batch
        )
        changed_days = finalize_aggregates(
            self.tallies.last_written(), BY_SITE, self.origins
        )
        self.table.upsert(changed_days.drop(MONTH), _SITE_DAY_KEYS, batch=batch)

    def result(self) -> DataFrame:
        return self.table.read()


class WindowFeatures(StreamJob):
    """Maintains running totals and window features for users, recomputing each site-month that receives new rows."""

    SCHEMA = (
        f"{_DAILY_USERS_SCHEMA}, cum_sum_users bigint, users_diff_7d bigint, users_diff_3d bigint, users_diff_1d bigint, "
        "users_median_window_7D double, users_cv_window_7D double, "
        "users_median_window_3D double, users_cv_window_3D double"
    )

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.table = ParquetTable.create(
            folder / "window_features", self.SCHEMA, BY_MONTH
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self.table.upsert(
            self._features(compute_daily_totals(df)),
            _SITE_MONTH_KEYS,
            combine=lambda days: self._features(_sum_daily_metrics(days)),
            batch=batch,
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _features(self, days: DataFrame) -> DataFrame:
        return add_window_features(
            days, running_totals(["users"]) | window_statistics(["users"])
        )


class DailyVsPartial(StreamJob):
    """Compares daily users with that day's snapshot, in any arrival order. The input is the union of both feeds."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.pairs = ParquetTable.create(
            folder / "pairs",
            f"{_DAILY_USERS_SCHEMA}, users_partial bigint",
            BY_MONTH_OF_DATE,
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self.pairs.upsert(
            roll_up_users_both_feeds(df),
            _SITE_DAY_KEYS,
            combine=lambda days: _sum_daily_metrics(days, ("users", "users_partial")),
            batch=batch,
        )

    def result(self) -> DataFrame:
        paired = self.pairs.read().filter("users IS NOT NULL").drop(MONTH)
        return paired.withColumns(comparisons.daily_vs_partial_columns(["users"]))


class MonthProgress(StreamJob):
    """Tracks each site-month's latest snapshot against the previous month's total, and when it was first exceeded."""

    SCHEMA = (
        "site_id bigint, aniomes int, fechafiltro date, "
        "users_partial bigint, Users_d1 bigint, total_m0_vs_parcial double, passed_on date"
    )

    def __init__(self, folder: Location, monthly: DataFrame):
        super().__init__(folder)
        self.last_months = materialize(get_last_month_totals(monthly), "monthly-totals")
        self.snapshots = ParquetTable.create(
            folder / "snapshots", _DAILY_USERS_SCHEMA, BY_MONTH
        )
        self.table = ParquetTable.create(
            folder / "month_progress", self.SCHEMA, f"{MONTH} div 100"
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self.snapshots.upsert(
            compute_daily_totals(df),
            _SITE_MONTH_KEYS,
            combine=_sum_daily_metrics,
            batch=batch,
        )
        days = self.snapshots.last_written().join(
            self.last_months, _SITE_MONTH_KEYS, "left"
        )
        months = days.groupBy(*_SITE_MONTH_KEYS, "Users_d1").agg(
            F.max(DATE).alias(DATE),
            F.max_by("users", DATE).alias("users_partial"),
            F.min(F.when(F.col("users") > F.col("Users_d1"), F.col(DATE))).alias(
                "passed_on"
            ),
        )
        changed_months = months.withColumns(
            comparisons.last_month_share_columns()
        ).select(*self.table.schema.names)
        self.table.upsert(changed_months, _SITE_MONTH_KEYS, batch=batch)

    def result(self) -> DataFrame:
        return self.table.read()


def _sum_daily_metrics(
    days: DataFrame, metrics: Sequence[str] = ("users",)
) -> DataFrame:
    return days.groupBy(SITE, MONTH, DATE).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
