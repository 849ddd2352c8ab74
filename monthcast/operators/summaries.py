"""Summaries of the daily estimates: one estimate per month, and the daily estimates for the latest month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.arithmetic import is_finite, truncate_to_integer
from monthcast.functions.calendar import day_key
from monthcast.operators.windows import month_window
from monthcast.schemas import BY_SITE, DATE, MONTH

FIRST_WEEK_ROWS = 7


def get_first_rows_per_month(
    daily_df: DataFrame, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Return up to the first seven rows per series and month, by date. These are not necessarily days 1 to 7."""
    numbered_df = daily_df.withColumn("place", F.row_number().over(month_window(keys)))
    return numbered_df.filter(F.col("place") <= FIRST_WEEK_ROWS).drop("place")


def compute_first_week_average(
    estimates_df: DataFrame, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Average the finite estimates among each month's first seven rows, truncating toward zero."""
    finite_estimate = _finite_estimate()
    return (
        get_first_rows_per_month(estimates_df, keys)
        .groupBy(*keys, MONTH)
        .agg(
            F.max(DATE).alias("last_date"),
            F.count(finite_estimate).cast("int").alias("days_used"),
            truncate_to_integer(F.avg(finite_estimate)).alias("estimate"),
        )
    )


def get_latest_month_rows(
    daily_df: DataFrame, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Return the rows in the latest month of each series."""
    ranked_df = daily_df.withColumn(
        "age", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(MONTH)))
    )
    return ranked_df.filter("age = 1").drop("age")


def compute_combined_summaries(
    estimates_df: DataFrame, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Combine ``compute_first_week_average`` (grain ``month``) and ``get_latest_month_rows`` (grain ``day``).

    A union of the two would compute the estimates twice; this needs only a single pass.
    """
    window = month_window(keys)
    flagged_df = estimates_df.select(
        *keys,
        MONTH,
        DATE,
        "estimate",
        (F.row_number().over(window) == 1).alias("opens_month"),
        F.avg(_finite_estimate())
        .over(window.rowsBetween(0, FIRST_WEEK_ROWS - 1))
        .alias("week_mean"),
        (F.col(MONTH) == F.max(MONTH).over(Window.partitionBy(*keys))).alias(
            "in_latest_month"
        ),
    )
    summary_structs = F.array(
        _summary_struct(
            "opens_month",
            "month",
            F.col(MONTH).cast("string"),
            truncate_to_integer(F.col("week_mean")).cast("double"),
        ),
        _summary_struct("in_latest_month", "day", day_key(DATE), F.col("estimate")),
    )
    return flagged_df.select(*keys, F.inline(summary_structs)).filter(
        "grain IS NOT NULL"
    )


def _summary_struct(
    flag_column: str, grain: str, ukey: Column, estimate: Column
) -> Column:
    return F.when(
        F.col(flag_column),
        F.struct(
            F.lit(grain).alias("grain"), ukey.alias("ukey"), estimate.alias("estimate")
        ),
    )


def _finite_estimate() -> Column:
    estimate = F.col("estimate")
    return F.when(is_finite(estimate), estimate)
