"""Exact top-k search over integer vectors, pruned by segment statistics (Hwang, Han and Ahn, 2012).

A vector's *summary* holds the mean and standard deviation of each segment, weighted to preserve the vector's norm. The
distance between two summaries is a lower bound on the distance between their vectors, so their inner product is an
upper bound. Each pair is checked against progressively finer summaries and pruned as soon as the bound falls below the
query's current k-th best score. Only the remaining pairs are scored exactly.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of blocks forms one cogroup, and only
its top k rows per query are passed to the final ranking.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.ragged import (
    list_offsets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    places,
    unpack_lists,
)
from monthcast.llm.workers import prepare_executors

_SENTINEL_SCORE = -(2**63) + 1
_REFINEMENT_FACTOR = 4
_TILE_QUERIES, _TILE_CANDIDATES = 256, 1024
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 32
# Loosens each bound by 1e-9 times the product of the vector norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = math.sqrt(1e-9)


class Metric(Enum):
    INNER_PRODUCT = "the inner product"
    EUCLIDEAN = "the squared distance, negated"


def quantize(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x of ``embedding`` quantized to floor(scale * x).

    Rows with a null ID, a null embedding, or a null, NaN or infinite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings_df.filter(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    metric: Metric = Metric.INNER_PRODUCT,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` best candidates per query, as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must have the output schema of ``quantize``. Candidates with the query's own ID are excluded, ties go to
    the smaller ID, and shorter vectors are zero-padded. Queries are deduplicated, while duplicate candidates are each
    ranked. Raises an error if a vector's norm is large enough for a score to overflow 64 bits.
    """
    spark = queries_df.sparkSession
    prepare_executors(spark)
    queries_df = queries_df.select("vec_id", "vector").distinct()
    num_query_blocks = math.ceil(queries_df.count() / block_rows) or 1
    num_candidate_blocks = math.ceil(
        max(
            candidates_df.count() / block_rows,
            spark.sparkContext.defaultParallelism / num_query_blocks,
        )
    )

    def group_by_block_pair(
        df: DataFrame, query_block: Column, candidate_block: Column
    ):
        blocks_df = df.select(
            "vec_id",
            "vector",
            query_block.alias("row"),
            candidate_block.alias("column"),
        )
        # Set the partition count explicitly: these partitions are small but CPU-heavy, so AQE must not coalesce them.
        return blocks_df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "row", "column"
        ).groupBy("row", "column")

    search = _BlockSearch(k, metric)
    scores_df = (
        group_by_block_pair(
            queries_df,
            _hash_block_id(num_query_blocks),
            _explode_block_ids(num_candidate_blocks),
        )
        .cogroup(
            group_by_block_pair(
                candidates_df,
                _explode_block_ids(num_query_blocks),
                _hash_block_id(num_candidate_blocks),
            )
        )
        .applyInArrow(
            lambda left, right: search.run(left, right),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def iter_segment_summaries(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield summaries of a matrix's rows, from coarsest (one segment) to finest (a few components per segment)."""
    vectors, dim = vectors.astype(np.float64), vectors.shape[1]
    tolerance = _BOUND_TOLERANCE * np.linalg.norm(vectors, axis=1, keepdims=True)
    num_segments = 1
    while num_segments * _REFINEMENT_FACTOR <= dim:
        starts = np.arange(num_segments) * dim // num_segments
        sizes = np.diff(starts, append=dim)
        means = np.add.reduceat(vectors, starts, axis=1) / sizes
        sum_squares = np.add.reduceat(
            (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
        )
        yield np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares), tolerance])
        num_segments *= _REFINEMENT_FACTOR


def _hash_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


@dataclass(frozen=True)
class _Block:
    """Vectors sorted by ID, with their squared norms and segment summaries."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "_Block":
        table = table.sort_by("vec_id")
        values, offsets = unpack_lists(table["vector"].combine_chunks())
        vectors = np.zeros((len(table), dim), np.int64)
        vectors[
            lengths_to_parent_indices(np.diff(offsets)), places(np.diff(offsets))
        ] = values
        max_squared_norm = (
            np.square(vectors, dtype=np.float64).sum(axis=1).max(initial=0)
        )
        if max_squared_norm >= 2**61:
            raise OverflowError(
                "Scores of these vectors may not fit 64 bits; quantize with a smaller scale"
            )
        # float64 multiplication is much faster, and sums are exact as long as they stay below 2**53.
        vectors = vectors.astype(np.float64) if max_squared_norm < 2**50 else vectors
        return cls(
            table["vec_id"].to_numpy(),
            vectors,
            np.square(vectors).sum(axis=1),
            list(iter_segment_summaries(vectors)),
        )

    def tiles(self, initial_size: int, max_size: int) -> Iterator["_Block"]:
        """Yield consecutive slices that double in size from ``initial_size`` up to ``max_size`` rows."""
        start, size = 0, initial_size
        while start < len(self.ids):
            rows = slice(start, start + size)
            yield _Block(
                self.ids[rows],
                self.vectors[rows],
                self.squares[rows],
                [level[rows] for level in self.levels],
            )
            start = start + size
            size = min(2 * size, max_size)


@dataclass(frozen=True)
class _BlockSearch:
    k: int
    metric: Metric

    def run(self, query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(query_table) and len(candidate_table):
            dim = max(
                np.diff(list_offsets(table["vector"].combine_chunks())).max()
                for table in (query_table, candidate_table)
            )
            candidates = _Block.of(candidate_table, dim)
            query_tiles = _Block.of(query_table, dim).tiles(
                _TILE_QUERIES, _TILE_QUERIES
            )
            results += [self._best(queries, candidates) for queries in query_tiles]
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    def _best(self, queries: _Block, candidates: _Block) -> np.ndarray:
        """Return top-k query IDs, candidate IDs and scores. Candidates are in ID order, so later ones lose ties."""
        query_indices = np.repeat(np.arange(len(queries.ids)), self.k)
        best_scores = np.full(len(query_indices), _SENTINEL_SCORE)
        best_ids = np.zeros(len(query_indices), np.int64)
        for tile in candidates.tiles(4 * self.k, _TILE_CANDIDATES):
            kth_scores = best_scores.reshape(-1, self.k)[:, -1:]
            mask = queries.ids[:, None] != tile.ids
            for query_level, tile_level in zip(
                queries.levels, tile.levels, strict=True
            ):
                mask &= (
                    self._score(
                        _masked_inner_products(query_level, tile_level, mask),
                        queries,
                        tile,
                    )
                    >= kth_scores
                )
            dtype = (
                np.float64
                if queries.vectors.dtype == tile.vectors.dtype == np.float64
                else np.int64
            )
            products = _masked_inner_products(
                np.asarray(queries.vectors, dtype),
                np.asarray(tile.vectors, dtype),
                mask,
            )
            scores = self._score(products.astype(np.int64), queries, tile)

            rows, columns = np.nonzero(mask & (scores > kth_scores))
            all_queries = np.concatenate([query_indices, rows])
            all_scores = np.concatenate([best_scores, scores[rows, columns]])
            top_positions = lengths_to_offsets(np.bincount(all_queries))[
                :-1, None
            ] + np.arange(self.k)
            top_indices = np.lexsort((-all_scores, all_queries))[top_positions.ravel()]
            best_scores = all_scores[top_indices]
            best_ids = np.concatenate([best_ids, tile.ids[columns]])[top_indices]
        return np.stack([queries.ids[query_indices], best_ids, best_scores])[
            :, best_scores != _SENTINEL_SCORE
        ]

    def _score(
        self, products: np.ndarray, queries: _Block, candidates: _Block
    ) -> np.ndarray:
        if self.metric is Metric.INNER_PRODUCT:
            return products
        return (
            2 * products
            - queries.squares.astype(np.int64)[:, None]
            - candidates.squares.astype(np.int64)
        )


def _masked_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return pairwise inner products of two matrices' rows. Only entries in ``mask`` are guaranteed to be computed."""
    if np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size:
        return left @ right.T
    rows, columns = np.nonzero(mask)
    products = np.zeros(mask.shape, left.dtype)
    products[rows, columns] = np.einsum("ij,ij->i", left[rows], right[columns])
    return products
