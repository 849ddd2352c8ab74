"""Dates and setup helpers shared by the queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from monthcast.concurrency import side_by_side
from monthcast.jobs.publish import PARTITIONS, EstimateTables
from monthcast.models.trees import TreeModel
from monthcast.plans.extract import Run
from monthcast.sinks.checks import TableCatalog
from monthcast.sinks.parquet_table import ParquetTable
from monthcast.sources.dataset import Dataset
from monthcast.sources.feeds import Feeds
from monthcast.storage import make_work_folder_path

# The queries use this run's timestamp as the current time.
TODAYS_RUN = Run(datetime(2024, 4, 21, 6))
OPEN_MONTH = TODAYS_RUN.month


def load_three_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Dataset(spark, data_dir).feeds()


def load_two_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Dataset(spark, data_dir).feeds(with_partial=False)


def load_stored_model(spark: SparkSession, data_dir: str, name: str) -> TreeModel:
    return TreeModel.load(table(spark, data_dir, "model_nodes"), name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Dataset(spark, data_dir).table(name)


def load_catalog(spark: SparkSession, data_dir: str) -> TableCatalog:
    return TableCatalog(table(spark, data_dir, "table_catalog"))


def estimates_copy(
    spark: SparkSession, data_dir: str, name: str = "estimate_daily"
) -> ParquetTable:
    """Create a writable copy of an estimate table. Writes to it are validated against the catalog."""
    location = make_work_folder_path(spark, "copy") / name
    return ParquetTable.copy_of(
        table(spark, data_dir, name),
        location,
        PARTITIONS[name],
        load_catalog(spark, data_dir),
    )


def copy_estimate_tables(spark: SparkSession, data_dir: str) -> EstimateTables:
    copy_tasks = (partial(estimates_copy, spark, data_dir, name) for name in PARTITIONS)
    return EstimateTables(*side_by_side(spark, *copy_tasks))
