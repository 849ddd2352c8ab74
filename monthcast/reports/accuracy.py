"""Accuracy of estimates against actual monthly users. ``open_month`` and later months have no final total yet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.arithmetic import (
    approximate_quantiles,
    is_finite,
    truncate_to_integer,
)
from monthcast.functions.calendar import month_key
from monthcast.functions.codegen import prevent_inlining
from monthcast.functions.parsing import parse_day_key
from monthcast.models.scoring import (
    LEVEL_SCALE,
    PREDICTION,
    Model,
    require_features,
    score,
)
from monthcast.operators.median import exact_median
from monthcast.operators.monthly import MONTH_USERS, monthly_totals
from monthcast.plans.estimates import filter_first_weeks
from monthcast.plans.features import (
    TWO_INPUT_FEATURES,
    build_timeline,
    derive_features,
    get_feature_names,
)
from monthcast.schemas import BY_SITE, DATE, MONTH, SITE
from monthcast.sources.feeds import Feeds
from monthcast.storage import materialize


def parse_estimate_dates(daily_estimates_df: DataFrame) -> DataFrame:
    """Parse the date and month from each daily estimate's key, dropping rows whose key is not a date."""
    parsed_df = daily_estimates_df.withColumn(
        DATE, prevent_inlining(parse_day_key(F.col("ukey")))
    ).filter(f"{DATE} IS NOT NULL")
    return parsed_df.select(SITE, month_key(DATE).alias(MONTH), DATE, "estimate")


def compute_accuracy_by_site(
    monthly_estimates_df: DataFrame, monthly_df: DataFrame, open_month: int
) -> DataFrame:
    """Compute each site's MAE, bias, WAPE and month with the largest absolute error (the earliest on ties)."""
    published_df = monthly_estimates_df.filter("estimate IS NOT NULL").selectExpr(
        SITE, f"int(ukey) AS {MONTH}", "estimate"
    )
    error = F.col("estimate") - F.col("actual")
    return (
        _join_actuals(published_df, monthly_df, open_month)
        .groupBy(SITE)
        .agg(
            F.count("*").alias("months"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
            F.try_divide(F.sum(F.abs(error).cast("double")), F.sum("actual")).alias(
                "wape"
            ),
            F.max_by(MONTH, F.struct(F.abs(error), -F.col(MONTH))).alias(
                f"worst_{MONTH}"
            ),
        )
    )


def compute_errors_by_day(
    daily_estimates_df: DataFrame, monthly_df: DataFrame, open_month: int
) -> DataFrame:
    """Compute the mean and exact median of the absolute relative error by day of month."""
    joined_df = _join_finite_daily_estimates_with_actuals(
        daily_estimates_df, monthly_df, open_month
    ).filter("actual > 0")
    errors_df = materialize(
        joined_df.selectExpr(
            "day_of_month", "abs(estimate - actual) / actual AS error"
        ),
        "errors",
    )
    means_df = errors_df.groupBy("day_of_month").agg(
        F.count("*").alias("estimates"), F.avg("error").alias("mean_error")
    )
    medians_df = exact_median(errors_df, ["day_of_month"], "error").withColumnRenamed(
        "median", "median_error"
    )
    return means_df.join(medians_df, "day_of_month")


def compute_error_bands(
    daily_estimates_df: DataFrame, monthly_df: DataFrame, open_month: int
) -> DataFrame:
    """Compute approximate quantiles of ``actual / estimate`` by day of month.

    Multiplying an estimate by the 10th and 90th percentiles gives its 80% prediction interval.
    """
    joined_df = _join_finite_daily_estimates_with_actuals(
        daily_estimates_df, monthly_df, open_month
    ).filter("estimate > 0")
    quantile_exprs = approximate_quantiles(
        F.col("actual") / F.col("estimate"), (10, 50, 90)
    )
    return joined_df.groupBy("day_of_month").agg(
        F.count("*").alias("estimates"), *quantile_exprs
    )


def backtest_models(
    feeds: Feeds,
    change_models: Mapping[str, Model],
    level_models: Mapping[str, Model],
    open_month: int,
) -> DataFrame:
    """Compare the error of first-week estimates with a naive previous-month baseline, per model and month.

    Models may use either feature table. All are scored in a single pass over the same site-months.
    """
    models = {**change_models, **level_models}
    for model in models.values():
        require_features(model, {*get_feature_names(feeds), *TWO_INPUT_FEATURES})
    labelled_df = build_timeline(feeds).filter(
        f"{MONTH} < {open_month:d} AND Y IS NOT NULL AND Users_d1 IS NOT NULL"
    )
    required_columns = {"Users_d1", "Y"}.union(
        *(model.feature_names for model in models.values())
    )
    daily_df = derive_features(
        filter_first_weeks(labelled_df, BY_SITE), sorted(required_columns)
    )

    mean_exprs = []
    for index, (name, model) in enumerate(models.items()):
        estimate = (
            F.col(PREDICTION) * LEVEL_SCALE
            if name in level_models
            else F.col("Users_d1") + F.col(PREDICTION)
        )
        daily_df = (
            score(daily_df, model)
            .withColumn(f"estimate_{index}", estimate)
            .drop(PREDICTION)
        )
        mean_exprs.append(
            F.struct(
                F.lit(name).alias("model_name"),
                truncate_to_integer(F.avg(f"estimate_{index}")).alias("estimate"),
            )
        )
    monthly_estimates_df = daily_df.groupBy(SITE, MONTH, "Users_d1", "Y").agg(
        F.array(*mean_exprs).alias("means")
    )

    totals_df = (
        monthly_estimates_df.select("*", F.inline("means"))
        .groupBy("model_name", MONTH)
        .agg(
            F.count("*").alias("site_count"),
            F.sum("Y").alias("actual"),
            F.expr("sum(abs(estimate - Y)) AS abs_error"),
            F.expr("sum(abs(Users_d1 - Y)) AS naive_abs_error"),
        )
    )
    return totals_df.withColumn("wape", F.try_divide("abs_error", "actual"))


def _join_finite_daily_estimates_with_actuals(
    daily_estimates_df: DataFrame, monthly_df: DataFrame, open_month: int
) -> DataFrame:
    finite_df = parse_estimate_dates(daily_estimates_df).filter(
        is_finite(F.col("estimate"))
    )
    return _join_actuals(finite_df, monthly_df, open_month).withColumn(
        "day_of_month", F.day(DATE)
    )


def _join_actuals(
    estimates_df: DataFrame, monthly_df: DataFrame, open_month: int
) -> DataFrame:
    actuals_df = (
        monthly_totals(monthly_df)
        .filter(F.col(MONTH) < open_month)
        .withColumnRenamed(MONTH_USERS, "actual")
    )
    return estimates_df.join(actuals_df, [SITE, MONTH])
