"""Filtering measurement rows by origin.

Extracts match origins loosely, like a SQL database with a case-insensitive collation. Features require an exact
match. ``reports.feeds.audit_origin_filter`` counts the rows that match loosely but not exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.schemas import DATE, ORIGIN, DEFAULT_MARKET, PORTAL, SECTIONS


def canonicalize_origin(origin: str) -> str:
    """Lowercase an origin and strip its trailing spaces, for loose matching."""
    return origin.rstrip(" ").lower()


def matches_origin_loosely(origin: str) -> Column:
    """Return a predicate for rows whose origin equals ``origin``, ignoring case and trailing spaces."""
    return F.lower(F.rtrim(ORIGIN)) == canonicalize_origin(origin)


def filter_origins(df: DataFrame, origins: Sequence[str] = (PORTAL,)) -> DataFrame:
    """Keep rows whose origin exactly matches one of ``origins``. The predicate is pushed down to the scan."""
    return df.filter(F.col(ORIGIN).isin(*origins))


def filter_usable_rows(df: DataFrame, origins: Sequence[str] = (PORTAL,)) -> DataFrame:
    """Keep the rows used to compute metrics: those with a non-null date and an allowed origin."""
    return filter_origins(df, origins).filter(f"{DATE} IS NOT NULL")


def normalize_origins(df: DataFrame, origins: Sequence[str] = SECTIONS) -> DataFrame:
    """Replace null origins, and those with no exact match in ``origins``, with ``DEFAULT_MARKET``."""
    origin = F.col(ORIGIN)
    return df.withColumn(
        ORIGIN, F.when(origin.isin(*origins), origin).otherwise(DEFAULT_MARKET)
    )
