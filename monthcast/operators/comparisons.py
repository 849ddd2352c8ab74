"""Features that compare a day with its month-to-date snapshot and with earlier months.

Division by zero returns null. With ``keep_infinity`` it returns infinity instead, for models trained on such values.
"""

import math
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.arithmetic import safe_divide
from monthcast.operators.rollup import METRICS, PARTIAL_SUFFIX
from monthcast.schemas import BY_SITE, DATE

# Possible offsets in days to the same day of the previous month, clamped to that month's last day.
_MONTH_LENGTHS = range(28, 32)


class SnapshotLookup(StrEnum):
    """Which days are eligible when looking up the previous month's snapshot."""

    DAILY = "daily"
    """Only days that also have daily metrics, as the stored models expect. A single-month run finds no match."""

    PARTIAL = "partial"
    """Every day with a snapshot."""


def monthly_trend_columns(*, keep_infinity: bool = False) -> dict[str, Column]:
    """Build differences and ratios between the three monthly lags. Ratios of positive infinity always become null."""
    lag_pairs = {
        suffix: [F.col(f"Users_{lag}") for lag in suffix.split("_")]
        for suffix in ("d1_d2", "d2_d3")
    }
    deltas = {
        f"delta_{suffix}": later - earlier
        for suffix, (later, earlier) in lag_pairs.items()
    }
    ratios = {
        f"r_delta_{suffix}": safe_divide(*pair, keep_infinity=keep_infinity)
        for suffix, pair in lag_pairs.items()
    }
    if keep_infinity:
        ratios = {
            name: F.when(ratio != math.inf, ratio) for name, ratio in ratios.items()
        }
    return deltas | ratios


def daily_vs_partial_columns(
    metrics: Sequence[str] = METRICS, *, keep_infinity: bool = False
) -> dict[str, Column]:
    """Build ``daily - partial`` and ``(daily - partial) / (partial + 1)`` columns for each metric."""
    columns = {}
    for metric in metrics:
        partial_value = F.col(metric + PARTIAL_SUFFIX)
        diff = F.col(metric) - partial_value
        columns[f"{metric}_daily_vs_partial"] = diff
        columns[f"{metric}_daily_vs_partial_div"] = safe_divide(
            diff, partial_value + 1.0, keep_infinity=keep_infinity
        )
    return columns


def attach_previous_partial(
    daily_df: DataFrame, lookup: SnapshotLookup, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Add ``previous_partial``: the month-to-date users exactly one calendar month earlier, or null if unavailable."""
    snapshot = F.col("users_partial")
    if lookup == SnapshotLookup.DAILY:
        snapshot = F.when(F.col("users").isNotNull(), snapshot)
    window = Window.partitionBy(*keys).orderBy(F.unix_date(DATE))
    candidates = F.array(
        *(
            F.max(snapshot).over(window.rangeBetween(-offset, -offset))
            for offset in _MONTH_LENGTHS
        )
    )
    offset_days = F.datediff(DATE, F.add_months(DATE, -1))
    return daily_df.withColumn(
        "previous_partial", F.get(candidates, offset_days - _MONTH_LENGTHS.start)
    )


def last_month_gap_columns(*, keep_infinity: bool = False) -> dict[str, Column]:
    """Build the difference ``previous_partial - users_partial`` and the ratio of ``users_partial`` to it."""
    users = F.col("users_partial")
    diff = F.col("previous_partial") - users
    return {
        "partial_today_vs_lastmonth": diff,
        "partial_today_vs_lastmonth_ratio": safe_divide(
            users, diff, keep_infinity=keep_infinity
        ),
    }


def last_month_share_columns(*, keep_infinity: bool = False) -> dict[str, Column]:
    """Build the ratio of month-to-date users to the previous month's total."""
    return {
        "total_m0_vs_parcial": safe_divide(
            F.col("users_partial"), F.col("Users_d1"), keep_infinity=keep_infinity
        )
    }
