import numpy as np
import pytest

from monthcast.models.correlation import correlate_pairs
from monthcast.queries.features import training_table
from monthcast.sources.small import create_small_df
from tests.builders import collect_sorted_tuples

SCHEMA = "x long, y double, fixed double, absent double"


def test_correlation_uses_pairwise_complete_rows_and_preserves_precision(spark):
    rows = [
        (10**12 + 1, 1.0, 0.1, None),
        (10**12 + 2, 3.0, 0.1, None),
        (10**12 + 3, 2.0, 0.1, None),
    ]
    df = create_small_df(
        spark, SCHEMA, [*rows, (-(10**15), None, None, None), (None, None, 7.0, None)]
    )
    assert collect_sorted_tuples(correlate_pairs(df.repartition(2), df.columns)) == [
        ("fixed", "absent", 0, None),
        ("x", "absent", 0, None),
        ("x", "fixed", 3, None),
        ("x", "y", 3, pytest.approx(0.5)),
        ("y", "absent", 0, None),
        ("y", "fixed", 3, None),
    ]
    assert collect_sorted_tuples(
        correlate_pairs(create_small_df(spark, SCHEMA, []), ["x", "y"])
    ) == [("x", "y", 0, None)]
