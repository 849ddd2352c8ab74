"""Extraction of a daily run's input data, and validation of which sites can be estimated from it."""

import calendar
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.calendar import timestamp_ntz_literal
from monthcast.operators.comparisons import SnapshotLookup
from monthcast.operators.monthly import LAGS
from monthcast.operators.origins import matches_origin_loosely
from monthcast.operators.skew import join_skewed
from monthcast.schemas import (
    BY_SITE,
    DATE,
    FEED,
    FEED_NAMES,
    LOADED_AT,
    ORIGIN,
    PORTAL,
    SITE,
)
from monthcast.sources.feeds import Feeds, has_null_metric

RUN_TIME = "run_time"
HISTORY_START = date(2021, 1, 1)
SNAPSHOT_MONTHS = 3

# Statuses that fail a site. ``no_days`` is not a failure: the site just has nothing to estimate.
FAILURE_STATUSES = ("no_anchor", "null_metric")


@dataclass(frozen=True)
class Run:
    """A daily run at local ``time``. ``origin`` is matched loosely for extraction and exactly for features.

    Monthly rows are read from ``history_start``, and snapshots from ``snapshot_start`` (default: three months back).
    """

    time: datetime
    lag_days: int = 0
    origin: str = PORTAL
    history_start: date = HISTORY_START
    snapshot_start: date | None = None

    @property
    def month(self) -> int:
        """The ``yyyyMM`` key of the month being estimated."""
        return self.time.year * 100 + self.time.month

    @property
    def last_day(self) -> date:
        """The inclusive end date for all three feeds: the day before the run, minus ``lag_days``."""
        return self.time.date() - timedelta(days=1 + self.lag_days)

    def first_day(self, feed: str) -> date:
        """Return the start of a feed's date range. On the 1st of a month, the daily range is empty."""
        run_date = self.time.date()
        return {
            "daily": run_date.replace(day=1),
            "monthly": self.history_start,
            "partial": self.snapshot_start
            or _subtract_months(run_date, SNAPSHOT_MONTHS),
        }[feed]

    def covers(self, feed: str) -> Column:
        """Return a predicate for rows within the date range of ``feed``."""
        return F.col(DATE).between(self.first_day(feed), self.last_day)

    def extracts(self, feed: str) -> Column:
        """Return a predicate for rows of ``feed`` that match the run's date range and origin."""
        return self.covers(feed) & matches_origin_loosely(self.origin)

    def narrowed_to_features(self, lookup: SnapshotLookup) -> "Run":
        """Return a copy of the run that excludes rows too old to affect a feature. Validation still needs those rows."""
        month_start = self.first_day("daily")
        earliest_lag_date = _subtract_months(month_start, max(LAGS.values()))
        earliest_snapshot_date = _subtract_months(
            month_start, 1 if lookup == SnapshotLookup.PARTIAL else 0
        )
        return replace(
            self,
            history_start=max(self.first_day("monthly"), earliest_lag_date),
            snapshot_start=max(self.first_day("partial"), earliest_snapshot_date),
        )


def extract(feeds: Feeds, run: Run) -> Feeds:
    """Filter each feed to the run's date range and origin, regardless of load time."""
    return feeds.map(lambda feed, df: df.filter(run.extracts(feed)))


def extract_runs(feeds: Feeds, runs: Sequence[Run], *, as_known: bool) -> Feeds:
    """Extract several runs that share an origin. With ``as_known``, each includes only rows loaded by its run time.

    Each row is emitted once per run that includes it, tagged with that run's ``RUN_TIME``. Using this column as an
    additional series key lets all runs share a single scan and query plan.
    """

    def run_time_if_included(run: Run, feed: str) -> Column:
        run_time = timestamp_ntz_literal(run.time)
        return F.when(
            (
                run.covers(feed) & (F.col(LOADED_AT) <= run_time)
                if as_known
                else run.covers(feed)
            ),
            run_time,
        )

    def explode_by_run(feed: str, df: DataFrame) -> DataFrame:
        in_date_range = F.col(DATE).between(
            min(run.first_day(feed) for run in runs), max(run.last_day for run in runs)
        )
        run_times = F.array(*(run_time_if_included(run, feed) for run in runs))
        filtered_df = df.filter(in_date_range & matches_origin_loosely(runs[0].origin))
        return filtered_df.withColumn(RUN_TIME, F.explode(run_times)).filter(
            f"{RUN_TIME} IS NOT NULL"
        )

    return feeds.map(explode_by_run)


def with_recency_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``recency``, the dense rank of each row's date within its series, where 1 is the latest.

    Distinct dates are ranked and joined back to avoid skew: a window over raw rows would put a whole site in one task.
    """
    recency_window = Window.partitionBy(*keys).orderBy(F.desc(DATE))
    ranked_dates_df = (
        df.groupBy(*keys, DATE)
        .count()
        .withColumn("recency", F.row_number().over(recency_window))
    )
    return join_skewed(df, ranked_dates_df, [*keys, DATE], "count").select(
        *df.columns, "recency"
    )


def validate_extracts(
    extracts: Feeds, origin: str, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Return row counts and a validation ``status`` for each series that has extracted rows.

    In order of precedence, the status is ``no_anchor`` (no monthly row), ``null_metric`` (in any extract),
    ``no_days`` (no daily row matches the origin exactly) or ``ok``.
    """
    return _compute_validation_status(
        extracts.stacked().withColumn("extracted", F.lit(True)), origin, keys
    )


def get_sites_per_run(
    feeds: Feeds, runs: Sequence[Run], *, as_known: bool
) -> DataFrame:
    """Pair each ``RUN_TIME`` with every site in ``feeds`` or, with ``as_known``, every site with a row loaded by then."""
    known_since = (
        F.min(LOADED_AT) if as_known else F.min(timestamp_ntz_literal(runs[0].time))
    )
    sites_df = feeds.stacked().groupBy(SITE).agg(known_since.alias("known_since"))
    run_times = F.explode(F.array(*(timestamp_ntz_literal(run.time) for run in runs)))
    return (
        sites_df.withColumn(RUN_TIME, run_times)
        .filter(f"known_since <= {RUN_TIME}")
        .drop("known_since")
    )


def validate_all_sites(feeds: Feeds, run: Run) -> DataFrame:
    """Apply the ``validate_extracts`` checks to every site in ``feeds``, including sites with no extracted rows."""
    flagged_feeds = feeds.map(
        lambda feed, df: df.withColumn("extracted", run.extracts(feed))
    )
    return _compute_validation_status(flagged_feeds.stacked(), run.origin, BY_SITE)


def _compute_validation_status(
    df: DataFrame, origin: str, keys: Sequence[str]
) -> DataFrame:
    def count_extracted(condition: Column) -> Column:
        return F.count_if(F.col("extracted") & condition)

    counts = {
        f"{feed}_rows": count_extracted(F.col(FEED) == feed) for feed in FEED_NAMES
    }
    counts["null_rows"] = count_extracted(has_null_metric())
    status = (
        F.when(counts["monthly_rows"] == 0, "no_anchor")
        .when(counts["null_rows"] > 0, "null_metric")
        .when(
            count_extracted((F.col(FEED) == "daily") & (F.col(ORIGIN) == origin)) == 0,
            "no_days",
        )
        .otherwise("ok")
    )
    return df.groupBy(*keys).agg(
        *(count.alias(name) for name, count in counts.items()), status.alias("status")
    )


def _subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from ``day``, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )
