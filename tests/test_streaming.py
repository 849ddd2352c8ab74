"""Streaming results match batch results regardless of arrival order or mid-batch interruptions."""

import random
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from monthcast.queries import streams_sql
from monthcast.sinks.checks import TableCatalog
from monthcast.sinks.parquet_table import Batch
from monthcast.sources.dataset import Dataset
from monthcast.streaming import measurements
from monthcast.streaming.ingest import ExportIngest
from tests.builders import feed, make_measurement, collect_sorted_tuples
from tests.sql_comparison import assert_matches_sql

DAILY_AND_PARTIAL_TABLES = ("audience_daily", "audience_partial")


@dataclass(frozen=True)
class StreamTestCase:
    """A streaming job's factory, its source tables, and the table whose commit triggers an interruption."""

    make: object
    sources: tuple
    stop_after: str


def make_export_ingest(folder, dataset):
    return ExportIngest(folder, TableCatalog(dataset.table("table_catalog")))


def month_progress(folder, dataset):
    return measurements.MonthProgress(folder, dataset.table("audience_monthly"))


def make_job_factory(job_type):
    return lambda folder, _: job_type(folder)


def deliver_input_files(data_dir, input_dir, table_names, parts):
    """Split each table's shuffled rows into thirds and write each requested part to `input_dir` as one file."""
    for name in table_names:
        table = pq.read_table(Path(data_dir) / f"{name}.parquet")
        shuffled_indices = random.Random(name).sample(
            range(table.num_rows), table.num_rows
        )
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in parts:
            pq.write_table(
                table.take(shuffled_indices[part::3]), input_dir / "in-transit"
            )
            (input_dir / "in-transit").rename(table_dir / f"{part}.parquet")


def test_rejected_files_and_malformed_lines_are_quarantined(data, folder):
    job = make_export_ingest(folder, data)
    job.apply(data.table("export_files").filter("site_id < 10"), Batch("test", 0))
    counts_by_reason = dict(job.quarantine.read().groupBy("reason").count().collect())
    assert counts_by_reason == {
        "target": 3,
        "columns": 4,
        "fields": 4,
        "date": 3,
        "metric": 4,
    }


def test_late_row_has_bounded_write_amplification(spark, data_root, folder, tmp_path):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )

    job = measurements.DailyRollup(folder)
    on_time_df = feed(spark, [make_measurement("2024-02-02", 8, site=-1)])
    job.apply(
        Dataset(spark, f"{data_root}/sf0.01").table("audience_daily").union(on_time_df),
        Batch("test", 0),
    )
    count_before = count_stored_rows()
    job.apply(
        feed(spark, [make_measurement("2024-02-02", 5, site=-1)]), Batch("test", 1)
    )
    assert count_before > 20_000
    assert count_stored_rows() - count_before <= 4
    assert collect_sorted_tuples(job.result().filter("site_id = -1"), "users") == [
        (13,)
    ]


def test_running_stream_picks_up_new_files(spark, data_dir, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    deliver_input_files(data_dir, input_dir, ["audience_daily"], [0])
    job = measurements.LatestMeasurements(folder / "job")
    query = job.start(
        Dataset(spark, str(input_dir)).stream("audience_daily"), every="1 second"
    )
    try:
        query.processAllAvailable()
        deliver_input_files(data_dir, input_dir, ["audience_daily"], [1, 2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), streams_sql.STREAM_LATEST_MEASUREMENTS, data_dir)
