"""Queries that normalize labels and clean entire tables."""

from pyspark.sql import DataFrame, SparkSession

from monthcast.operators.cleaning import (
    delete_apostrophes,
    look_up,
    null_out_missing,
    scrub_labels,
)
from monthcast.operators.origins import normalize_origins
from monthcast.queries.common import table
from monthcast.schemas import LOADED_AT, DEFAULT_MARKET, SITE


def normalize_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows, mapping any origin that is not a known section to the default origin."""
    return normalize_origins(table(spark, data_dir, "audience_daily").drop(LOADED_AT))


def clean_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN values and their string representations with null in the sites table."""
    return null_out_missing(table(spark, data_dir, "sites"))


def clean_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove apostrophes from the sites table."""
    return delete_apostrophes(table(spark, data_dir, "sites"))


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all but safe ASCII characters from the string columns of the sites table."""
    return scrub_labels(table(spark, data_dir, "sites").drop("sample_rate"))


def lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each site's market name, falling back to the default for unknown codes."""
    sites_df = table(spark, data_dir, "sites").select(SITE, "market_code")
    market_codes_df = table(spark, data_dir, "market_codes")
    return look_up(
        sites_df,
        market_codes_df,
        code="market_code",
        value="market_name",
        default=DEFAULT_MARKET,
    )
