"""Test the approximate queries against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from monthcast.queries import cleaning_sql, reports, reports_sql
from monthcast.queries.common_sql import union_feeds, month_key
from monthcast.sources.visits import approximate_users
from tests.builders import collect_sorted_tuples
from tests.sql_comparison import connect


@pytest.fixture(params=["odd", "larger"])
def tables(request, data_dir, data_root):
    return data_dir if request.param == "odd" else str(data_root / "sf0.1")


def zip_with_sql_rows(df, sql, tables_dir):
    return zip(
        collect_sorted_tuples(df),
        sorted(connect(tables_dir).sql(sql).fetchall()),
        strict=True,
    )


def assert_counts_close(actual, expected):
    assert list(actual) == [
        pytest.approx(count, abs=max(2, 0.05 * count)) for count in expected
    ]


def assert_quantiles_close(actual, probabilities, values):
    sorted_values = sorted(values)
    for quantile, probability in zip(actual, probabilities, strict=True):
        lower_rank = bisect_left(sorted_values, quantile)
        upper_rank = bisect_right(sorted_values, quantile)
        assert lower_rank < upper_rank
        assert lower_rank <= (probability + 0.01) * len(sorted_values)
        assert upper_rank >= (probability - 0.01) * len(sorted_values)


def test_session_quantiles(spark, tables):
    exact_sql = f"""
        SELECT origen, {month_key()}, count(*), list(sessions) FROM ({cleaning_sql.NORMALIZE_ORIGIN})
        WHERE fechafiltro IS NOT NULL AND sessions IS NOT NULL GROUP BY ALL"""
    for actual, expected in zip_with_sql_rows(
        reports.approx_session_quantiles(spark, tables), exact_sql, tables
    ):
        assert actual[:3] == expected[:3]
        assert_quantiles_close(actual[3:], (0.5, 0.9, 0.99), expected[3])


def test_error_bands(spark, tables):
    exact_sql = f"""
        SELECT day_of_month, count(*), list(actual / estimate) FROM ({reports_sql.DAILY_ESTIMATES_WITH_ACTUALS})
        WHERE estimate > 0 GROUP BY ALL"""
    for actual, expected in zip_with_sql_rows(
        reports.approx_error_bands(spark, tables), exact_sql, tables
    ):
        assert actual[:2] == expected[:2]
        assert_quantiles_close(actual[2:], (0.1, 0.5, 0.9), expected[2])


def test_feed_coverage(spark, tables):
    exact_sql = f"""
        SELECT feed, {month_key()}, count(*), count(DISTINCT site_id), count(DISTINCT view_id), count(DISTINCT origen)
        FROM ({union_feeds()}) WHERE fechafiltro IS NOT NULL GROUP BY ALL"""
    for actual, expected in zip_with_sql_rows(
        reports.approx_feed_coverage(spark, tables), exact_sql, tables
    ):
        assert actual[:3] == expected[:3]
        assert_counts_close(actual[3:], expected[3:])


def test_returning_users_count_once_in_large_audiences(spark):
    # Three days of 100,000 users each, with a 50% overlap between consecutive days.
    visits_df = spark.range(300_000).select(
        F.lit("a").alias("series"),
        F.expr("date_add(DATE '2024-01-01', int(id div 100000)) AS fechafiltro"),
        F.expr("id - id div 100000 * 50000 AS user_id"),
    )
    actual = collect_sorted_tuples(
        approximate_users(visits_df, ["series"]), "fechafiltro", "users_partial"
    )
    assert_counts_close([users for _, users in actual], [100_000, 150_000, 200_000])
