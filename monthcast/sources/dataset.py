"""Batch and streaming readers for a folder of Parquet tables."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from monthcast.operators.stacking import union_with_label
from monthcast.schemas import FEED, TABLE_SCHEMAS
from monthcast.sources.feeds import Feeds


@dataclass(frozen=True)
class Dataset:
    """A folder in which each table is a file or subfolder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame, using its declared schema if it has one."""
        reader = (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            if name in TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, *, bytes_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, starting with existing files and picking up new ones as they arrive."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # Use a glob so that a single file also matches; a literal streaming source path must be a folder.
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self.folder))
        return reader.parquet(f"{escaped_folder}/{{{name}.parquet}}")

    def stream_daily_and_partial(
        self, *, bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Union the daily and month-to-date streams, labeling each row with its feed name."""
        feed_names = ("daily", "partial")
        return union_with_label(
            FEED,
            {
                feed: self.stream(f"audience_{feed}", bytes_per_batch=bytes_per_batch)
                for feed in feed_names
            },
        )

    def feeds(self, *, with_partial: bool = True) -> Feeds:
        return Feeds(
            daily=self.table("audience_daily"),
            monthly=self.table("audience_monthly"),
            partial=self.table("audience_partial") if with_partial else None,
        )
