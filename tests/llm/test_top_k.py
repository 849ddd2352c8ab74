import math
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.errors import PythonException

from monthcast.llm.queries import best_inner_products
from monthcast.llm.queries_sql import BEST_INNER_PRODUCTS
from monthcast.llm.top_k import Metric, quantize, iter_segment_summaries, top_k
from monthcast.sources.small import create_small_df
from tests.sql_comparison import assert_matches_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"
METRIC_TERMS = {
    Metric.INNER_PRODUCT: lambda x, y: x * y,
    Metric.EUCLIDEAN: lambda x, y: -((x - y) ** 2),
}


def brute_force_top_k(queries, candidates, k, metric):
    for query_id, query in queries:
        scored = [
            (
                -sum(
                    METRIC_TERMS[metric](x, y)
                    for x, y in zip_longest(query, vector, fillvalue=0)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def test_segment_summaries_give_increasingly_tight_lower_bounds():
    vectors = np.random.default_rng(0).integers(-99, 99, (50, 70))
    distances = [
        np.linalg.norm(matrix[1:] - matrix[0], axis=1)
        for matrix in (*iter_segment_summaries(vectors), vectors)
    ]
    assert len(distances) == 4
    assert (np.diff(distances, axis=0) > 0).all()


@pytest.mark.parametrize("metric", Metric)
def test_search_matches_brute_force(spark, metric):
    rng = np.random.default_rng(1)
    # Random walks are smooth, so most pairs are pruned. Also cover noise, ties, mismatched lengths and large values.
    vectors = rng.integers(-9, 10, (1500, 32)).cumsum(axis=1).tolist()
    vectors += (
        rng.integers(-1, 2, (200, 32)).tolist()
        + [vectors[0]] * 20
        + [[], [0] * 32, [5], [1] * 40]
    )
    vectors += [[2**29, i] for i in range(8)]
    candidates = [*enumerate(vectors), (1, vectors[1])]
    queries = [*candidates[:1700:100], *candidates[-14:-1]]
    queries_df = create_small_df(spark, VECTOR_SCHEMA, [*queries, queries[0]])
    candidates_df = create_small_df(spark, VECTOR_SCHEMA, candidates)
    actual = top_k(queries_df, candidates_df, 5, metric=metric).collect()
    assert sorted(actual) == sorted(brute_force_top_k(queries, candidates, 5, metric))


def test_small_blocks_and_fewer_than_k_candidates(spark):
    rows = [(i, [i % 3, -i]) for i in range(7)]
    df = create_small_df(spark, VECTOR_SCHEMA, rows).selectExpr(
        "*", "1 AS row", "2 AS score"
    )
    actual = top_k(df, df, 9, block_rows=2).collect()
    assert sorted(actual) == list(
        brute_force_top_k(rows, rows, 9, Metric.INNER_PRODUCT)
    )
    assert (
        top_k(df.limit(0), df, 5).collect() == top_k(df, df.limit(0), 5).collect() == []
    )


def test_raises_on_int64_score_overflow(spark):
    df = create_small_df(spark, VECTOR_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="smaller scale"):
        top_k(df, df, 1).collect()


def test_only_finite_vectors_are_quantized(spark):
    rows = [
        (1, [0.5, -0.001, 0.999]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, []),
    ]
    df = create_small_df(
        spark, "vec_id long, embedding array<float>", [*rows, (None, [1.0])]
    )
    assert quantize(df).collect() == [(1, [128, -1, 255]), (6, [])]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert assert_matches_sql(
        best_inner_products(spark, data_dir), BEST_INNER_PRODUCTS, data_dir
    )
