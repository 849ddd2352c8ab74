"""Base class for streaming jobs.

Measurements can arrive months late and must still be counted, so a watermark could never evict state. Instead of
holding all history in the executors' state store, these jobs keep state in stored tables and write only the keys
affected by each micro-batch. Each table commits the batch id together with its rows, making writes idempotent: when
Spark replays a batch after a restart, tables that already committed it skip it and the others apply it.
"""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from monthcast.sinks.parquet_table import Batch
from monthcast.storage import Location


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``. Reuse the folder to resume the job."""

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def apply(self, df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream: DataFrame, *, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"10 minutes"``), or ``availableNow`` if omitted."""
        job_id = self._job_id()
        writer = stream.writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(
            lambda df, batch_id: self.apply(df, Batch(job_id, batch_id))
        ).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _job_id(self) -> str:
        """Get or create the id under which tables record this job's batches. Moving the folder doesn't change it."""
        id_file = self.folder / "job_id.json"
        if not id_file.exists():
            id_file.create_json(uuid.uuid4().hex)
        return id_file.read_json()
