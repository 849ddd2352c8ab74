"""From raw measurement rows to one row per series and day.

Sums combine before the shuffle by themselves; the exact median of sessions doesn't. So rows are first *tallied*: one
row per series, day and distinct session count. That spreads a huge site over many tasks and collapses repeated rows
before any shuffle. What then meets in one task is small, because ``k`` distinct counts take about ``k * k / 2``
sessions: a site with ten billion sessions a day has under 150,000 tallies for it. Tallies also add up, which lets
streams keep them as their state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.arithmetic import total
from monthcast.functions.calendar import month_key
from monthcast.operators.origins import filter_usable_rows
from monthcast.operators.stacking import union_with_label
from monthcast.partitioning import repartition_by_keys, compute_num_partitions
from monthcast.schemas import BY_SITE, DATE, FEED, MONTH, ORIGIN, PORTAL

METRICS = ("users", "sessions", "sessions_median", "pageviews", "origens")
PARTIAL_SUFFIX = "_partial"

# The columns of a tally, after its keys. ``origin_no`` is the origin's place in the list of allowed ones.
PARTIAL_AGG_SCHEMA = "fechafiltro date, sessions bigint, origin_no int, copies bigint, users bigint, pageviews bigint"


def compute_daily_totals(
    rows: DataFrame,
    metrics: Sequence[str] = ("users",),
    keys: Sequence[str] = BY_SITE,
    origins: Sequence[str] = (PORTAL,),
) -> DataFrame:
    """Sum ``metrics`` per series and day. The cheap rollup, for uses that need no median."""
    sums = (
        filter_usable_rows(rows, origins)
        .groupBy(*keys, DATE)
        .agg(*(total(name).alias(name) for name in metrics))
    )
    return _with_month_key(sums, keys)


def roll_up(
    rows: DataFrame,
    keys: Sequence[str] = BY_SITE,
    origins: Sequence[str] = (PORTAL,),
    partitions: int | None = None,
) -> DataFrame:
    """The five ``FIGURES`` per series and day: three sums, the median of sessions and the number of origins.

    Without ``partitions``, the usable rows are counted at once to find how many they need.
    """
    partitions = partitions or compute_num_partitions(filter_usable_rows(rows, origins))
    return finalize_aggregates(
        pre_aggregate(rows, keys, origins), keys, origins, partitions
    )


def pre_aggregate(
    rows: DataFrame, keys: Sequence[str], origins: Sequence[str]
) -> DataFrame:
    """One row per series, day, session count and origin, with how often it occurs and what else those rows hold."""
    origin_no = F.lit(0)
    for place, origin in enumerate(origins[1:], start=1):
        origin_no = F.when(F.col(ORIGIN) == origin, place).otherwise(origin_no)
    columns = {"origin_no": origin_no, "copies": F.expr("bigint(sessions IS NOT NULL)")}
    return merge_tallies(filter_usable_rows(rows, origins).withColumns(columns), keys)


def merge_tallies(tallies: DataFrame, keys: Sequence[str] = BY_SITE) -> DataFrame:
    """Add up tallies that were made from different rows."""
    alike = tallies.groupBy(*keys, DATE, "sessions", "origin_no")
    return alike.agg(
        *(total(name).alias(name) for name in ("copies", "users", "pageviews"))
    )


def finalize_aggregates(
    tallies: DataFrame, keys: Sequence[str], origins: Sequence[str], partitions: int = 1
) -> DataFrame:
    """The figures of each series and day, from tallies that were made with the same ``keys`` and ``origins``."""
    marked = _flag_median_rows(
        repartition_by_keys(tallies, [*keys, DATE], partitions), keys
    )
    return _with_month_key(
        marked.groupBy(*keys, DATE).agg(*_metric_aggregates(origins)), keys
    )


def roll_up_both_feeds(
    daily: DataFrame,
    partial: DataFrame,
    keys: Sequence[str] = BY_SITE,
    origins: Sequence[str] = (PORTAL,),
) -> DataFrame:
    """The figures of the daily and the month-to-date feed side by side, on every day that either has.

    This is a full outer join that costs no shuffle of its own and is one to one by construction. The month-to-date
    figures carry ``PARTIAL_SUFFIX``. A feed's users are null exactly on the days that it lacks.
    """
    both = union_with_label(FEED, {"daily": daily, "partial": partial})
    return finalize_both_feeds(
        pre_aggregate_both_feeds(both, keys, origins),
        keys,
        origins,
        compute_num_partitions(filter_usable_rows(both, origins)),
    )


def pre_aggregate_both_feeds(
    rows: DataFrame, keys: Sequence[str], origins: Sequence[str]
) -> DataFrame:
    """The tallies of the stacked rows of both feeds, with ``is_partial`` as one more key."""
    return pre_aggregate(
        rows.selectExpr("*", f"{FEED} = 'partial' AS is_partial"),
        [*keys, "is_partial"],
        origins,
    )


def finalize_both_feeds(
    tallies: DataFrame, keys: Sequence[str], origins: Sequence[str], partitions: int = 1
) -> DataFrame:
    """``roll_up_both``, from the result of ``tally_both``."""
    marked = _flag_median_rows(
        repartition_by_keys(tallies, [*keys, DATE], partitions), [*keys, "is_partial"]
    )
    figures = [
        *_metric_aggregates(origins, "NOT is_partial"),
        *_metric_aggregates(origins, "is_partial", PARTIAL_SUFFIX),
    ]
    return _with_month_key(marked.groupBy(*keys, DATE).agg(*figures), keys)


def roll_up_users_both_feeds(
    rows: DataFrame, keys: Sequence[str] = BY_SITE, origins: Sequence[str] = (PORTAL,)
) -> DataFrame:
    """Like ``roll_up_both``, for the users alone, from the stacked raw rows of both feeds."""
    sums = (
        F.expr(
            f"sum(coalesce(users, 0)) FILTER (WHERE {FEED} = '{feed}') AS users{suffix}"
        )
        for feed, suffix in (("daily", ""), ("partial", PARTIAL_SUFFIX))
    )
    return _with_month_key(
        filter_usable_rows(rows, origins).groupBy(*keys, DATE).agg(*sums), keys
    )


def _flag_median_rows(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag the one or two session counts that hold a day's middle positions."""
    day = f"PARTITION BY {', '.join([*keys, DATE])} ORDER BY sessions ROWS BETWEEN UNBOUNDED PRECEDING"
    counted = tallies.selectExpr(
        "*",
        f"sum(copies) OVER ({day} AND CURRENT ROW) AS so_far",
        f"sum(copies) OVER ({day} AND UNBOUNDED FOLLOWING) AS in_all",
    )
    return counted.selectExpr(
        "*", "2 * (so_far - copies) <= in_all AND in_all <= 2 * so_far AS is_middle"
    )


def _metric_aggregates(
    origins: Sequence[str], condition: str = "true", suffix: str = ""
) -> list[Column]:
    chosen = f"FILTER (WHERE {condition})"
    formulas = {
        "users": f"sum(users) {chosen}",
        "sessions": f"sum(coalesce(sessions, 0) * copies) {chosen}",
        "sessions_median": f"avg(if(is_middle, sessions, NULL)) {chosen}",
        "pageviews": f"sum(pageviews) {chosen}",
        "origens": " + ".join(
            f"max(bigint(origin_no = {place})) {chosen}"
            for place in range(len(origins))
        ),
    }
    return [F.expr(f"{formulas[name]} AS {name}{suffix}") for name in METRICS]


def _with_month_key(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    return days.select(*keys, month_key(DATE).alias(MONTH), *days.columns[len(keys) :])
