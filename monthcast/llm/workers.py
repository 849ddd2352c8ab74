"""Helpers for applying functions to Arrow batches on the executors."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthcast.shipping import ship_library

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 << 20


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once, and cap the Arrow batch size in bytes unless already configured.

    Text sizes vary by orders of magnitude, so a row limit would not bound worker memory.
    """
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    ship_library(spark)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` with one Arrow array per argument."""
    prepare_executors(spark)
    return F.arrow_udf(lambda *columns: func(*columns), return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition. It must yield lists of columns in ``schema`` order."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(cols, schema=arrow_schema) for cols in func(batches)
        ),
        schema,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch. It must return columns in ``schema`` order and may change the row count."""
    return map_partitions(df, lambda batches: map(func, batches), schema)
