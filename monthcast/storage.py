"""Utilities for accessing the cluster file system and materializing intermediate results to survive executor loss."""

import json
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Location:
    """A file or folder on any Hadoop-compatible file system. Intended for small metadata, not table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified(self) -> "Location":
        """Return this location with a fully qualified URI, for readers that treat a bare path as local."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the names of the entries in this folder, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content).encode())

    def create(self, content: bytes) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write. Never overwrites."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.path)

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all nodes. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthcast-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def make_work_folder_path(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / f"monthcast-{label}-{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, location: Location) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if the folder exists."""
    df.write.parquet(location.path)
    return location.spark.read.schema(df.schema).parquet(location.path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and reload it, so it can be reused without recomputation.

    This truncates the lineage like a checkpoint, and also gives later steps column pruning and accurate size statistics.
    """
    return write_and_reload(df, make_work_folder_path(df.sparkSession, label))
