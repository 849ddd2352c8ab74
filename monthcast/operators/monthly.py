"""Monthly totals and the values derived from them: lag features, training labels and anchors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.arithmetic import total
from monthcast.functions.calendar import month_key, month_key_to_index, shift_month_key
from monthcast.operators.origins import filter_usable_rows
from monthcast.partitioning import repartition_by_keys
from monthcast.schemas import BY_SITE, DATE, MONTH, PORTAL

MONTH_USERS = "month_users"
LAGS = {"Users_d1": 1, "Users_d2": 2, "Users_d3": 3}
LABELS = ("Y", "Y_DIFF")


def monthly_totals(
    monthly_df: DataFrame,
    keys: Sequence[str] = BY_SITE,
    origins: Sequence[str] = (PORTAL,),
) -> DataFrame:
    """Sum users per series and calendar month, regardless of the day of month. Months without rows are omitted."""
    usable_df = filter_usable_rows(monthly_df, origins)
    return usable_df.groupBy(*keys, month_key(DATE).alias(MONTH)).agg(
        total("users").alias(MONTH_USERS)
    )


def get_last_month_totals(
    monthly_df: DataFrame, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Return ``monthly_totals`` shifted forward by one calendar month, as ``Users_d1``."""
    next_month = shift_month_key(F.col(MONTH), 1).alias(MONTH)
    return monthly_totals(monthly_df, keys).select(
        *keys, next_month, F.col(MONTH_USERS).alias("Users_d1")
    )


def attach_lags_and_labels(
    daily_df: DataFrame,
    totals_df: DataFrame,
    keys: Sequence[str] = BY_SITE,
    num_partitions: int = 1,
) -> DataFrame:
    """Add the month's ``LAGS`` and ``LABELS`` to each daily row, using the output of ``monthly_totals``.

    Lag N is the total exactly N calendar months earlier, or null if that month is missing. ``Y`` is the month's own
    total, and ``Y_DIFF`` is its change from the most recent earlier month that has a total.

    Daily rows and totals are unioned instead of joined. This leaves the result partitioned by the series keys alone,
    so downstream windows and per-series joins need no further shuffle. Large series do not cause skew, since each
    series has only one row per day.
    """
    timeline_df = repartition_by_keys(
        daily_df.unionByName(totals_df, allowMissingColumns=True), keys, num_partitions
    )
    timeline_df = timeline_df.withColumn("month_no", month_key_to_index(F.col(MONTH)))
    window = Window.partitionBy(*keys).orderBy("month_no")
    latest_total = F.last(MONTH_USERS, ignorenulls=True)
    columns = {
        name: latest_total.over(window.rangeBetween(-lag, -lag))
        for name, lag in {**LAGS, "Y": 0}.items()
    }
    columns["earlier_users"] = latest_total.over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    enriched_df = timeline_df.withColumns(columns).filter(f"{MONTH_USERS} IS NULL")
    return enriched_df.selectExpr(
        *daily_df.columns, *LAGS, "Y", "Y - earlier_users AS Y_DIFF"
    )


def monthly_targets(totals_df: DataFrame, keys: Sequence[str] = BY_SITE) -> DataFrame:
    """Return each month's labels, along with the earlier month used as the baseline for ``Y_DIFF``."""
    window = Window.partitionBy(*keys).orderBy(MONTH)
    users = F.col(MONTH_USERS)
    return totals_df.select(
        *keys,
        MONTH,
        users.alias("Y"),
        F.lag(MONTH).over(window).alias(f"previous_{MONTH}"),
        (users - F.lag(users).over(window)).alias("Y_DIFF"),
    )


def attach_labels(
    daily_df: DataFrame, totals_df: DataFrame, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Left join the ``LABELS`` onto an existing daily table, such as stored features. Unlabelled rows are kept."""
    return daily_df.join(
        monthly_targets(totals_df, keys), [*keys, MONTH], "left"
    ).select(*daily_df.columns, *LABELS)


def get_latest_measurement(
    monthly_df: DataFrame, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Return each series' latest date, with the sum of its users as ``anchor`` (null if all values are null)."""
    users_by_date_df = (
        monthly_df.filter(f"{DATE} IS NOT NULL")
        .groupBy(*keys, DATE)
        .agg(F.sum("users").alias("users"))
    )
    return users_by_date_df.groupBy(*keys).agg(
        F.max(DATE).alias(DATE), F.max_by("users", DATE).alias("anchor")
    )


def get_latest_anchors(
    monthly_df: DataFrame,
    keys: Sequence[str] = BY_SITE,
    origins: Sequence[str] = (PORTAL,),
) -> DataFrame:
    """Return each series' baseline for predicted changes: the users of its latest usable rows, with nulls as 0."""
    return get_latest_measurement(
        filter_usable_rows(monthly_df, origins), keys
    ).selectExpr(*keys, "coalesce(anchor, 0) AS anchor")
