"""Streaming queries. Each starts a job in a new working directory and runs it until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from monthcast.queries.common import (
    load_catalog,
    estimates_copy,
    load_stored_model,
    table,
)
from monthcast.schemas import ESTIMATE_KEY
from monthcast.sources.dataset import Dataset
from monthcast.storage import make_work_folder_path
from monthcast.streaming import measurements
from monthcast.streaming.estimates import LiveEstimates
from monthcast.streaming.ingest import ChangeFeed, ExportIngest


def stream_latest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and restated measurements, keeping the latest per site, view, date and origin."""
    job = measurements.LatestMeasurements(make_work_folder_path(spark, "stream"))
    return job.drain(Dataset(spark, data_dir).stream("audience_daily"))


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics per site and day across all sections."""
    job = measurements.DailyRollup(make_work_folder_path(spark, "stream"))
    return job.drain(Dataset(spark, data_dir).stream("audience_daily"))


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals and window features for each site's user counts."""
    job = measurements.WindowFeatures(make_work_folder_path(spark, "stream"))
    return job.drain(Dataset(spark, data_dir).stream("audience_daily"))


def stream_daily_vs_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's users with its month-to-date snapshot."""
    job = measurements.DailyVsPartial(make_work_folder_path(spark, "stream"))
    return job.drain(Dataset(spark, data_dir).stream_daily_and_partial())


def stream_month_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-to-date users with the previous month's total and find the date they first exceeded it."""
    job = measurements.MonthProgress(
        make_work_folder_path(spark, "stream"),
        table(spark, data_dir, "audience_monthly"),
    )
    return job.drain(Dataset(spark, data_dir).stream("audience_partial"))


def stream_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and daily estimates for each site's latest month."""
    monthly_df = table(spark, data_dir, "audience_monthly")
    model = load_stored_model(spark, data_dir, "change_full")
    job = LiveEstimates(make_work_folder_path(spark, "stream"), monthly_df, model)
    return job.drain(Dataset(spark, data_dir).stream_daily_and_partial())


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change stream into a copy of the daily estimates."""
    job = ChangeFeed(
        make_work_folder_path(spark, "stream"),
        estimates_copy(spark, data_dir),
        ESTIMATE_KEY,
        "change_id",
    )
    return job.drain(Dataset(spark, data_dir).stream("estimate_changes"))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid rows from the CSV exports whose headers match the target table's schema."""
    job = ExportIngest(
        make_work_folder_path(spark, "stream"), load_catalog(spark, data_dir)
    )
    return job.drain(Dataset(spark, data_dir).stream("export_files"))
