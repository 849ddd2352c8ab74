"""Attribute a tree model's predictions, and their day-over-day changes, to individual features.

A node's expected value is the mean leaf value of the rows that pass through it. Each split on a row's decision path
changes the expected value, and that change is attributed to the split feature. The contributions therefore sum exactly
to the prediction minus the baseline, which is the mean prediction.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthcast.models.scoring import require_features
from monthcast.models.trees import Node, TreeModel
from monthcast.schemas import BY_SITE, DATE
from monthcast.storage import materialize

_SUMMARY_SCHEMA = "prediction double, moved_by double, main_cause string, main_cause_moved_by double, baseline double"


def explain_predictions(
    model: TreeModel, features_df: DataFrame, keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Decompose each series' daily ``prediction`` into a ``baseline`` and one ``from_<feature>`` column per feature.

    ``moved_by`` is the change in the prediction since the series' previous day. ``main_cause`` is the feature whose
    contribution changed most and ``main_cause_moved_by`` is that change; both are null if no contribution changed.
    """
    require_features(model, features_df.columns)
    feature_names = model.feature_names
    id_cols = [*keys, DATE]
    leaves_df = features_df.select(
        *id_cols, F.array(*model.reached_leaves().values()).alias("leaves")
    )
    previous_leaves = F.lag("leaves").over(Window.partitionBy(*keys).orderBy(DATE))
    leaves_df = materialize(leaves_df.withColumn("earlier", previous_leaves), "routes")

    # Safe to collect: at most one row per leaf of the model.
    leaf_counts = (
        leaves_df.select(F.posexplode("leaves")).groupBy("pos", "col").count().collect()
    )
    baseline, leaf_contribs = _compute_leaf_contributions(
        model, {(tree, leaf): count for tree, leaf, count in leaf_counts}
    )

    def sum_contributions(leaves: pa.ListArray) -> np.ndarray:
        leaf_indices = (
            leaves.flatten().to_numpy().reshape(len(leaves), len(leaf_contribs))
        )
        totals = np.zeros((len(leaves), len(feature_names)))
        for tree_index, tree_contribs in enumerate(leaf_contribs):
            totals += tree_contribs[leaf_indices[:, tree_index]]
        return totals

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contribs = sum_contributions(batch["leaves"])
            deltas = contribs - sum_contributions(
                pc.coalesce(batch["earlier"], batch["leaves"])
            )
            top_feature = np.abs(deltas).argmax(axis=1)
            is_unchanged = ~deltas.any(axis=1)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in id_cols},
                    "prediction": baseline + contribs.sum(axis=1),
                    "moved_by": pc.if_else(
                        batch["earlier"].is_valid(), deltas.sum(axis=1), None
                    ),
                    "main_cause": pa.array(feature_names).take(
                        pa.array(top_feature, mask=is_unchanged)
                    ),
                    "main_cause_moved_by": pa.array(
                        deltas[np.arange(len(top_feature)), top_feature],
                        mask=is_unchanged,
                    ),
                    "baseline": np.full(len(top_feature), baseline),
                    **{
                        f"from_{name}": column
                        for name, column in zip(feature_names, contribs.T, strict=True)
                    },
                }
            )

    added_fields = StructType.fromDDL(
        ", ".join([_SUMMARY_SCHEMA, *(f"from_{name} double" for name in feature_names)])
    )
    return leaves_df.mapInArrow(
        explain_batches, StructType([*leaves_df.select(*id_cols).schema, *added_fields])
    )


def _compute_leaf_contributions(
    model: TreeModel, leaf_counts: Mapping[tuple[int, int], int]
) -> tuple[float, list[np.ndarray]]:
    """Return the baseline and, for each tree, a leaf-by-feature matrix of decision path contributions."""
    counts = {
        leaf: leaf_counts.get((tree_index, leaf_index), 0)
        for tree_index, root in enumerate(model.roots)
        for leaf_index, leaf in enumerate(model.leaves(root))
    }

    def expected_value(node: Node) -> float:
        leaves = list(model.leaves(node))
        return sum(counts[leaf] * leaf.leaf_value for leaf in leaves) / max(
            sum(counts[leaf] for leaf in leaves), 1
        )

    def compute_subtree_contributions(node: Node) -> np.ndarray:
        if node.is_leaf:
            return np.zeros((1, len(model.feature_names)))
        child_contribs = [
            compute_subtree_contributions(child) for child in model.children(node)
        ]
        for contribs, child in zip(child_contribs, model.children(node), strict=True):
            contribs[:, model.feature_names.index(node.feature_name)] += expected_value(
                child
            ) - expected_value(node)
        return np.vstack(child_contribs)

    return sum(map(expected_value, model.roots)), [
        compute_subtree_contributions(root) for root in model.roots
    ]
