"""Build the daily, monthly and month-to-date feeds from visit-level records.

A *visit* is one session: the series keys, its date, a nullable ``user_id``, and its number of ``pages``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.arithmetic import hll_sketch, total
from monthcast.functions.calendar import month_key
from monthcast.operators.windows import month_to_date_window
from monthcast.schemas import DATE, MONTH
from monthcast.sources.feeds import Feeds


def count_visits(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``users``, ``new_users``, ``sessions`` and ``pageviews`` per series and day.

    The only large shuffle has one row per user and month, with the user's active days encoded as a bitmask.
    A user counts as new on their first active day of the month, given by the lowest set bit.
    """
    visits = visits.dropna(subset=[*keys, DATE])
    user_months = (
        visits.filter("user_id IS NOT NULL")
        .groupBy(*keys, F.trunc(DATE, "month").alias("month_start"), "user_id")
        .agg(F.expr(f"bit_or(shiftleft(1, day({DATE}) - 1)) AS days"))
    )
    active_days = (
        user_months.selectExpr(
            *keys, "month_start", "days", "bit_count((days & -days) - 1) AS first_day"
        )
        .selectExpr("*", "explode(sequence(first_day, 30)) AS day")
        .filter("bit_get(days, day) = 1")
        .selectExpr(
            *keys,
            f"date_add(month_start, day) AS {DATE}",
            "1 AS users",
            "int(day = first_day) AS new_users",
        )
    )
    sessions = visits.selectExpr(*keys, DATE, "1 AS sessions", "pages AS pageviews")
    grouped_by_day = active_days.unionByName(
        sessions, allowMissingColumns=True
    ).groupBy(*keys, DATE)
    return grouped_by_day.agg(
        *(
            total(name).alias(name)
            for name in ("users", "new_users", "sessions", "pageviews")
        )
    )


def build_feeds_from_counts(counts: DataFrame, keys: Sequence[str]) -> Feeds:
    """Build the feeds from the output of ``count_visits``. Monthly rows are dated on the month's last day."""
    source_columns = {
        "users": "new_users",
        "sessions": "sessions",
        "pageviews": "pageviews",
    }
    mtd_sums = [
        F.sum(source).over(month_to_date_window(keys)).alias(name)
        for name, source in source_columns.items()
    ]
    monthly_sums = [
        F.sum(source).alias(name) for name, source in source_columns.items()
    ]
    return Feeds(
        daily=counts.select(*keys, DATE, *source_columns),
        monthly=counts.groupBy(*keys, F.last_day(DATE).alias(DATE)).agg(*monthly_sums),
        partial=counts.withColumn(MONTH, month_key(DATE)).select(
            *keys, DATE, *mtd_sums
        ),
    )


def approximate_users(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact month-to-date sessions and approximate daily and month-to-date users per series and day.

    Avoids shuffling user ids: each task emits one HyperLogLog sketch per day, and the daily sketches are merged.
    """
    grouped_by_day = visits.dropna(subset=[*keys, DATE]).groupBy(*keys, DATE)
    sketches = grouped_by_day.agg(
        F.count("*").alias("sessions"), hll_sketch("user_id").alias("sketch")
    )
    mtd_window = month_to_date_window(keys)
    return sketches.withColumn(MONTH, month_key(DATE)).select(
        *keys,
        DATE,
        F.sum("sessions").over(mtd_window).alias("sessions_partial"),
        F.hll_sketch_estimate("sketch").alias("users"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(mtd_window)).alias(
            "users_partial"
        ),
    )
