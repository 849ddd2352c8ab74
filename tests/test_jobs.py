from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime

import pytest
from monthcast.jobs.exports import InvalidExportError, load_valid_files
from monthcast.jobs.refresh import refresh_features, store_features
from monthcast.plans.extract import Run
from monthcast.plans.features import build_features
from monthcast.sinks.parquet_table import ParquetTable
from monthcast.sources.exports import LINE_SCHEMA
from monthcast.sources.feeds import Feeds
from tests.builders import feed, make_measurement, collect_sorted_tuples
from tests.sql_comparison import assert_same_rows

RUN = Run(datetime(2024, 3, 31, 6))
GOOD = 1
NO_ANCHOR = 2
FAILS_LATER = 3
MISSPELLED = 4
EXPECTED_FAILURES = [
    (NO_ANCHOR, "no_anchor"),
    (FAILS_LATER, "null_metric"),
    (MISSPELLED, "no_anchor"),
]

EXPECTED_PUBLISHED_ROWS = [
    ("estimate_daily", GOOD, "20240328", 1000.5, "2024-03-31 06:00:00"),
    ("estimate_daily", GOOD, "20240330", 1003.0, "2024-03-31 06:00:00"),
    ("estimate_monthly", GOOD, "202403", 1001.0, "2024-03-31 06:00:00"),
]


@pytest.fixture(scope="module")
def feeds(spark):
    daily = [
        make_measurement("2024-02-29", None, site=GOOD),
        make_measurement("2024-03-28", 10, site=GOOD),
        make_measurement("2024-03-30", 20, site=GOOD),
        make_measurement("2024-03-31", 30, site=GOOD),
        make_measurement("2024-04-01", 40, site=GOOD),
        make_measurement("2024-03-28", 10, site=NO_ANCHOR),
        make_measurement("2024-03-28", 10, site=FAILS_LATER),
        make_measurement(
            "2024-03-29", 10, None, site=FAILS_LATER, loaded="2024-03-30 06:00:01"
        ),
    ]
    monthly = [
        make_measurement("2024-02-29", 1000, site=GOOD),
        make_measurement("2024-03-31", 2000, site=GOOD),
        make_measurement("2022-01-31", 500, site=FAILS_LATER),
        make_measurement(
            "2024-02-29",
            700,
            site=MISSPELLED,
            origin="Protal",
            loaded="2024-03-30 06:00:00",
        ),
    ]
    partial = [
        make_measurement("2024-02-29", 900, site=GOOD),
        make_measurement("2024-03-30", 950, site=GOOD),
    ]
    return Feeds(
        daily=feed(spark, daily),
        monthly=feed(spark, monthly),
        partial=feed(spark, partial),
    )


@contextmanager
def stopping_at_monthly_write(monkeypatch, sink_type, *, after=0):
    """Allow ``after`` upserts of monthly estimates, then fail the next one with ``InterruptedError``."""
    original_upsert = sink_type.upsert
    allowed_writes = []

    def upsert_or_interrupt(table, rows, keys):
        if dict(rows.dtypes)["ukey"] == "bigint":
            if len(allowed_writes) == after:
                raise InterruptedError
            allowed_writes.append(table)
        original_upsert(table, rows, keys)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sink_type, "upsert", upsert_or_interrupt)
        yield


def test_incremental_feature_refresh_matches_full_rebuild(data, folder):
    feeds = data.feeds(with_partial=False)
    cutoff = datetime(2024, 3, 10)
    table = store_features(feeds, folder, loaded_before=cutoff)
    old_files = set(table.read().inputFiles())

    assert (
        not refresh_features(table, feeds, loaded_since=cutoff)
        .filter("is_new")
        .isEmpty()
    )
    assert (
        refresh_features(table, feeds, loaded_since=cutoff).filter("is_new").isEmpty()
    )
    assert refresh_features(table, feeds, loaded_since=datetime(2100, 1, 1)).isEmpty()
    assert_same_rows(table.read(), build_features(feeds))
    assert old_files & set(table.read().inputFiles())


def test_fail_on_fault_raises_and_writes_nothing_for_invalid_export(data, folder):
    table = ParquetTable.create(folder, LINE_SCHEMA)
    with pytest.raises(InvalidExportError, match="of file"):
        load_valid_files(data.table("export_files"), table, fail_on_fault=True)
    assert table.read().isEmpty()
