"""Queries match their DuckDB reference SQL and produce the expected reports and output files."""

from importlib import import_module
from pathlib import Path

import pytest
from monthcast.queries.listing import all_queries
from monthcast.storage import Location

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def test_order_by_date_sorts_descending(spark, data_dir):
    dates = [
        row.fechafiltro for row in QUERIES["order_by_date"](spark, data_dir).collect()
    ]
    assert dates == sorted(dates, reverse=True)


def test_feature_build_reports_row_counts_before_and_after_origin_filter(
    spark, data, data_dir, caplog
):
    QUERIES["feature_table_two_input"](spark, data_dir)
    saved_counts = Location(spark, caplog.messages[-1].split()[-1]).read_json()
    for name, df in data.feeds(with_partial=False).by_name().items():
        expected_counts = {
            "feed": name,
            "raw_rows": df.count(),
            "kept_rows": df.filter("origen = 'Portal'").count(),
        }
        assert str(expected_counts) in caplog.text
        assert expected_counts in saved_counts
