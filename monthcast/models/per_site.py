"""Per-site linear regression of monthly distinct users on month-to-date average daily users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators.monthly import attach_lags_and_labels, monthly_totals
from monthcast.operators.rollup import compute_daily_totals
from monthcast.operators.windows import month_to_date_window
from monthcast.schemas import MONTH, SITE


def fit_site_regressions(
    daily_df: DataFrame, monthly_df: DataFrame, open_month: int
) -> DataFrame:
    """Fit least-squares ``slope``, ``intercept`` and ``r2`` per site, using days in closed months that have a total.

    All three are null unless both the averages and the totals vary. The fits are computed as aggregates, so all sites
    are fitted in a single pass.
    """
    days_df = attach_lags_and_labels(
        compute_daily_totals(daily_df).filter(F.col(MONTH) < open_month),
        monthly_totals(monthly_df),
    )
    training_df = days_df.withColumn(
        "x", F.avg("users").over(month_to_date_window())
    ).filter("Y IS NOT NULL")
    has_variance = (F.min("x") < F.max("x")) & (F.min("Y") < F.max("Y"))
    aggs = {"slope": F.regr_slope, "intercept": F.regr_intercept, "r2": F.regr_r2}
    return training_df.groupBy(SITE).agg(
        F.count("*").alias("points"),
        *(F.when(has_variance, agg("Y", "x")).alias(name) for name, agg in aggs.items())
    )
