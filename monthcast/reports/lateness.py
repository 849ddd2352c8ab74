"""Reports on late-arriving data: point-in-time metrics for each morning run, and stale estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.arithmetic import total
from monthcast.functions.calendar import month_key
from monthcast.functions.parsing import parse_day_key, parse_time
from monthcast.operators.origins import filter_usable_rows
from monthcast.operators.windows import month_to_date_window
from monthcast.plans.extract import HISTORY_START
from monthcast.schemas import DATE, FEED, LOADED_AT, MONTH, SITE, WRITTEN_AT
from monthcast.sources.feeds import Feeds


def replay_morning_runs(
    daily_df: DataFrame, monthly_df: DataFrame, run_hour: int = 6
) -> DataFrame:
    """Return cumulative monthly users per site and day, with the users and anchor visible to the next morning's run.

    To avoid joining each day to its full history, each row becomes an event on the first day whose run can read it.
    Cumulative windows over a site's events then give the state on every day.
    """
    usable_df = filter_usable_rows(
        Feeds(
            daily=daily_df, monthly=monthly_df.filter(F.col(DATE) >= HISTORY_START)
        ).stacked()
    )
    increments_df = _compute_daily_increments(_aggregate_arrivals(usable_df, run_hour))

    history_window = (
        Window.partitionBy(SITE)
        .orderBy(MONTH, DATE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The latest monthly date visible so far, with its users as of its most recent load.
    latest_anchor = F.max(F.struct("anchor_date", DATE, "anchor_users")).over(
        history_window
    )
    states_df = increments_df.withColumn(MONTH, month_key(DATE)).select(
        SITE,
        DATE,
        "users",
        F.sum("users").over(month_to_date_window()).alias("cum_sum_users"),
        F.sum("seen_users").over(month_to_date_window()).alias("seen_cum_sum_users"),
        F.sum("seen_days").over(month_to_date_window()).cast("int").alias("seen_days"),
        latest_anchor.alias("anchor"),
    )
    return states_df.filter("users IS NOT NULL").selectExpr(
        "* EXCEPT (users, anchor)",
        "anchor.anchor_date AS seen_anchor_date",
        "anchor.anchor_users AS seen_anchor",
    )


def find_stale_estimates(
    monthly_estimates_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Find published monthly estimates whose date range has daily rows loaded after the estimate was written.

    Each estimate is exploded into one row per covered day. Joining by day instead of by month reduces skew from
    large sites.
    """
    published_df = monthly_estimates_df.select(
        SITE,
        parse_day_key(F.concat(F.col("ukey").cast("string"), F.lit("01"))).alias(
            "first_day"
        ),
        parse_time(F.col(WRITTEN_AT)).alias("written"),
    )
    covered_days_df = (
        published_df.selectExpr(
            "*", "least(last_day(first_day), date(written) - 1) AS last_day"
        )
        .filter("written IS NOT NULL AND first_day <= last_day")
        .selectExpr(
            SITE, "written", f"explode(sequence(first_day, last_day)) AS {DATE}"
        )
    )
    grouped_by_load = filter_usable_rows(daily_df).groupBy(SITE, DATE, LOADED_AT)
    loads_df = grouped_by_load.agg(
        F.count("*").alias("rows"), total("users").alias("users")
    )
    # Force a sort-merge join: Spark uses the pre-explode size estimate and might broadcast 31 times as much data.
    late_df = loads_df.join(covered_days_df.hint("merge"), [SITE, DATE]).filter(
        f"{LOADED_AT} > written"
    )
    return late_df.groupBy(SITE, month_key(DATE).alias(MONTH)).agg(
        F.sum("rows").alias("late_rows"),
        F.count_distinct(DATE).alias("late_days"),
        F.sum("users").alias("late_users"),
        F.max(LOADED_AT).alias(f"last_{LOADED_AT}"),
    )


def _aggregate_arrivals(df: DataFrame, run_hour: int) -> DataFrame:
    """Sum users by site, feed, date and ``seen_on``, the first day whose next-morning run includes the rows."""
    # Subtract an extra microsecond so that a row loaded exactly at run time is included in that run.
    load_day_sql = (
        f"date({LOADED_AT} - INTERVAL '{run_hour}:00:00.000001' HOUR TO SECOND)"
    )
    seen_on = F.expr(f"greatest({DATE}, {load_day_sql}) AS seen_on")
    arrivals_df = (
        df.groupBy(SITE, FEED, DATE, seen_on)
        .agg(total("users").alias("users"))
        .repartition(SITE)
    )
    arrival_window = Window.partitionBy(SITE, FEED, DATE).orderBy("seen_on")
    return arrivals_df.withColumns(
        {
            "is_first": F.row_number().over(arrival_window) == 1,
            "users_so_far": F.sum("users").over(arrival_window),
        }
    )


def _compute_daily_increments(arrivals_df: DataFrame) -> DataFrame:
    """Return the final users per site and day, with the users, days and anchor that became visible that day."""
    # Emit two events per arrival: one on its measurement date and one on the day it first becomes visible.
    events_df = arrivals_df.selectExpr(
        "*", f"stack(2, false, {DATE}, true, seen_on) AS (is_seen, day)"
    )
    seen_in_month = f"{FEED} = 'daily' AND is_seen AND day <= last_day({DATE})"
    increments_df = events_df.groupBy(SITE, "day").agg(
        F.expr(f"sum(users) FILTER (WHERE {FEED} = 'daily' AND NOT is_seen) AS users"),
        F.expr(f"sum(if({seen_in_month}, users, 0)) AS seen_users"),
        F.expr(f"count_if({seen_in_month} AND is_first) AS seen_days"),
        F.expr(
            f"max({DATE}) FILTER (WHERE {FEED} = 'monthly' AND is_seen) AS anchor_date"
        ),
        F.expr(
            f"max_by(users_so_far, {DATE}) FILTER (WHERE {FEED} = 'monthly' AND is_seen) AS anchor_users"
        ),
    )
    return increments_df.withColumnRenamed("day", DATE)
