import math
import pickle
import random
import statistics
from collections import defaultdict
from operator import itemgetter
from types import SimpleNamespace

import pytest
from numpy.testing import assert_allclose
from monthcast.models.python_model import PythonModel
from monthcast.models.scoring import MissingFeatureError, score
from monthcast.sources.small import create_small_df
from tests.builders import day, collect_sorted_tuples, walk
from tests.sql_comparison import connect


def refit_row_by_row(model, rows):
    residuals = [row["Y_DIFF"] for row in rows]
    expected = {}
    for root in model.roots:
        assigned_leaves = [walk(model, root, row) for row in rows]
        residuals_by_leaf = defaultdict(list)
        for leaf, residual in zip(assigned_leaves, residuals, strict=True):
            residuals_by_leaf[leaf].append(residual)
        for leaf in model.leaves(root):
            leaf_residuals = residuals_by_leaf[leaf]
            value = (
                0.9 * leaf.leaf_value + 0.1 * statistics.fmean(leaf_residuals)
                if leaf_residuals
                else leaf.leaf_value
            )
            expected[leaf.node_id] = (len(leaf_residuals), value)
        residuals = [
            residual - expected[leaf.node_id][1]
            for leaf, residual in zip(assigned_leaves, residuals, strict=True)
        ]
    return expected


def test_python_model_receives_declared_features_in_order_with_nulls_as_nan(spark):
    def predict(batch):
        assert list(batch.columns) == ["y", "x"]
        return (batch.iloc[:, 0] * 10 + batch.iloc[:, 1].fillna(-1)).to_numpy()

    df = create_small_df(
        spark,
        "x bigint, other string, y int",
        [(1, "a", 2), (None, "b", 3), (1, "c", None)],
    )
    model = PythonModel(SimpleNamespace(feature_names_in_=["y", "x"], predict=predict))
    assert collect_sorted_tuples(score(df, model), "other", "prediction") == [
        ("a", 21.0),
        ("b", 29.0),
        ("c", None),
    ]
    with pytest.raises(MissingFeatureError):
        score(df.drop("x"), model)


def test_python_model_loads_from_pickle_and_requires_feature_names(
    spark, folder, tmp_path
):
    (tmp_path / "model.pkl").write_bytes(
        pickle.dumps(SimpleNamespace(feature_name_=["x"], predict=itemgetter("x")))
    )
    assert collect_sorted_tuples(
        score(
            create_small_df(spark, "x int", [(4,)]),
            PythonModel.load(folder / "model.pkl"),
        )
    ) == [(4, 4.0)]
    with pytest.raises(TypeError):
        PythonModel(object())
