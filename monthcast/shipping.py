"""Utilities for distributing files and the library itself to executors."""

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from monthcast.storage import Location, make_work_folder_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on Python workers, even where it isn't installed. Runs once per SparkContext."""
    if spark.sparkContext not in _shipped_contexts:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                zip_file.writestr(name, source)
        spark.sparkContext.addPyFile(
            write_shared_file(spark, "library", "zip", buffer.getvalue()).path
        )
        _shipped_contexts.add(spark.sparkContext)


def write_shared_file(
    spark: SparkSession, purpose: str, extension: str, content: bytes
) -> Location:
    """Write a file to the shared folder under a unique name, which Spark requires for files sent to executors."""
    location = Location(
        spark, f"{make_work_folder_path(spark, purpose).path}.{extension}"
    ).qualified()
    location.create(content)
    return location


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
