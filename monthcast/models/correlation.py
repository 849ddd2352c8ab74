"""Compute pairwise correlations of many columns in a single pass.

One ``corr`` per pair would need thousands of aggregates, far more than Spark can compile. Instead, each task reduces
its batches to moments using matrix products, so only one row per pair and task is shuffled. Moments are centered on the
means of each pair's non-null rows to avoid catastrophic cancellation with large values.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.shipping import ship_library
from monthcast.sources.small import create_small_df

_PER_SIDE_FIELDS = [
    f"{name}_{side} double"
    for name in ("mean", "squares", "low", "high")
    for side in "ab"
]
_MOMENTS_SCHEMA = ", ".join(
    ["pair long", "rows long", "products double", *_PER_SIDE_FIELDS]
)


def correlate_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``name_a``, ``name_b``, ``row_count`` and the Pearson ``correlation`` for each pair of ``columns``.

    Names within a pair follow the order of ``columns``. Each pair uses only the rows where both columns are non-null,
    and its correlation is null unless both columns vary over those rows.
    """
    ship_library(df.sparkSession)
    moments_df = df.select(
        *(F.col(name).cast("double") for name in columns)
    ).mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)

    def subtract_global_mean(mean_col: str) -> Column:
        window = Window.partitionBy("pair")
        return F.col(mean_col) - F.sum(F.col("rows") * F.col(mean_col)).over(
            window
        ) / F.sum("rows").over(window)

    centered_df = moments_df.filter("rows > 0").withColumns(
        {side: subtract_global_mean(f"mean_{side}") for side in "ab"}
    )
    corr_sql = """CASE WHEN min(low_a) < max(high_a) AND min(low_b) < max(high_b) THEN try_divide(
        sum(products + rows * a * b), sqrt(sum(squares_a + rows * a * a)) * sqrt(sum(squares_b + rows * b * b))) END"""
    corr_df = centered_df.groupBy("pair").agg(
        F.sum("rows").alias("row_count"), F.expr(corr_sql).alias("correlation")
    )
    indexed_pairs = (
        (pair_id, *pair) for pair_id, pair in enumerate(combinations(columns, 2))
    )
    pairs_df = create_small_df(
        df.sparkSession, "pair long, name_a string, name_b string", indexed_pairs
    )
    return pairs_df.join(corr_df, "pair", "left").fillna({"row_count": 0}).drop("pair")


class _Moments(NamedTuple):
    """Square matrices of statistics. Entry (a, b) describes column a over the rows where both a and b are non-null."""

    rows: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Moments":
        columns = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(columns)
        columns_by_mask = defaultdict(list)
        for index, mask in enumerate(not_null):
            columns_by_mask[mask.tobytes()].append(index)

        moments = cls(*np.zeros((6, len(columns), len(columns))))
        for left, right in combinations_with_replacement(columns_by_mask.values(), 2):
            both_not_null = not_null[left[0]] & not_null[right[0]]
            centered = []
            for group, other_group in ((left, right), (right, left)):
                values = columns[group].compress(both_not_null, axis=1)
                cells = np.ix_(group, other_group)
                moments.rows[cells] = values.shape[1]
                moments.mean[cells] = mean = values.sum(1, keepdims=True) / max(
                    values.shape[1], 1
                )
                moments.low[cells] = values.min(1, keepdims=True, initial=np.inf)
                moments.high[cells] = values.max(1, keepdims=True, initial=-np.inf)
                centered.append(values - mean)
                moments.squares[cells] = np.square(centered[-1]).sum(1, keepdims=True)
            moments.products[np.ix_(left, right)] = products = (
                centered[0] @ centered[1].T
            )
            moments.products[np.ix_(right, left)] = products.T
        return moments

    def merged(self, other: "_Moments") -> "_Moments":
        counts = self.rows + other.rows
        delta = other.mean - self.mean
        weight = other.rows / np.maximum(counts, 1)
        return _Moments(
            counts,
            self.products + other.products + self.rows * weight * delta * delta.T,
            self.mean + weight * delta,
            self.squares + other.squares + self.rows * weight * delta**2,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = map(_Moments.of, batches)
    if (first := next(batch_moments, None)) is not None:
        counts, products, *per_side_stats = reduce(
            _Moments.merged, batch_moments, first
        )
        pairs = np.triu_indices(len(counts), 1)
        columns = [
            np.arange(len(pairs[0])),
            counts[pairs].astype(np.int64),
            products[pairs],
        ]
        columns += [
            side[pairs] for matrix in per_side_stats for side in (matrix, matrix.T)
        ]
        yield pa.record_batch(
            columns, names=[field.split()[0] for field in _MOMENTS_SCHEMA.split(", ")]
        )
