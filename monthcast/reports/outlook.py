"""Month-over-month outlook reports based on the published monthly estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators.cleaning import look_up
from monthcast.operators.monthly import get_last_month_totals
from monthcast.schemas import MONTH, DEFAULT_MARKET, SITE


def compute_expected_changes(
    monthly_estimates_df: DataFrame, monthly_df: DataFrame
) -> DataFrame:
    """Compare each published estimate with the site's actual users in the previous calendar month, if both exist."""
    published_df = monthly_estimates_df.filter("estimate IS NOT NULL").selectExpr(
        SITE, f"int(ukey) AS {MONTH}", "estimate"
    )
    joined_df = published_df.join(
        get_last_month_totals(monthly_df), [SITE, MONTH]
    ).withColumnRenamed("Users_d1", "previous_users")
    return joined_df.selectExpr("*", "estimate - previous_users AS expected_change")


def aggregate_outlook_by_market(
    changes_df: DataFrame, sites_df: DataFrame, market_codes_df: DataFrame
) -> DataFrame:
    """Aggregate ``compute_expected_changes`` by market and month. Missing market names become ``DEFAULT_MARKET``."""
    markets_df = look_up(
        sites_df.select(SITE, "market_code"),
        market_codes_df,
        code="market_code",
        value="market_name",
    )
    totals_df = (
        changes_df.join(markets_df, SITE, "left")
        .groupBy(
            F.coalesce("market_name", F.lit(DEFAULT_MARKET)).alias("market_name"), MONTH
        )
        .agg(
            F.count("*").alias("site_count"),
            *(F.sum(name).alias(name) for name in ("estimate", "previous_users")),
        )
    )
    return totals_df.selectExpr(
        "*", "try_divide(estimate - previous_users, previous_users) AS growth"
    )


def find_top_movers(changes_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the sites with the largest expected gains and losses per month. Tasks shuffle only their local top N."""
    change = F.col("expected_change")
    movers_df = changes_df.filter(change != 0).withColumn(
        "direction", F.when(change > 0, "up").otherwise("down")
    )
    rank_window = Window.partitionBy(MONTH, "direction").orderBy(
        F.abs(change).desc(), SITE
    )
    ranked_df = movers_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked_df.select(
        MONTH, "direction", "place", SITE, "estimate", "previous_users", change
    )
