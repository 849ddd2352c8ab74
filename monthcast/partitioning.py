"""Partition sizing based on row counts.

Spark sizes post-shuffle tasks by compressed bytes. A row of daily metrics compresses to a few dozen bytes, but takes
about a kilobyte in a task that sorts for several windows at once. These shuffles are therefore sized by row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def compute_num_partitions(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Return the number of partitions ``df`` needs. Triggers a count.

    Results above one are rounded up to a multiple of the core count so that no core is idle.
    """
    num_tasks = math.ceil(df.count() / rows_per_task)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(num_tasks / num_cores) * num_cores if num_tasks > 1 else 1


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into at least ``num_partitions`` partitions. If that is 1, Spark picks the count."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1
        else df.repartition(*keys)
    )
