"""Inspect models and their inputs: feature profiling, compatibility checks and feature importance."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.models.scoring import require_features
from monthcast.models.trees import Node, TreeModel
from monthcast.schemas import MONTH

# Predictions within this absolute tolerance are treated as equal.
SHIFT_TOLERANCE = 1e-6


def profile_features(features_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return row count, null count, min, max and mean per month and feature, to reveal drift and missing inputs."""
    values_sql = ", ".join(f"double({name})" for name in feature_names)
    unpivoted_df = features_df.selectExpr(
        MONTH, f"posexplode(array({values_sql})) AS (place, value)"
    )
    profile_df = unpivoted_df.groupBy(MONTH, "place").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count("value")).alias("null_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    name = F.split(F.lit(",".join(feature_names)), ",")[F.col("place")]
    return profile_df.withColumn("place", name).withColumnRenamed(
        "place", "feature_name"
    )


def check_models(
    nodes_df: DataFrame, features_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return the split count, availability in ``feature_names`` and null count for each stored model and feature.

    A model is ``usable`` if all its features are available.
    """
    nulls_df = features_df.selectExpr(
        *(f"count(*) - count({name}) AS {name}" for name in feature_names)
    )
    splits_df = (
        nodes_df.filter("NOT is_leaf")
        .groupBy("model_name", "feature_name")
        .agg(F.count("*").alias("splits"))
    )
    is_available = F.col("null_rows").isNotNull()
    return splits_df.join(
        nulls_df.unpivot([], None, "feature_name", "null_rows"), "feature_name", "left"
    ).select(
        "model_name",
        "feature_name",
        "splits",
        is_available.alias("available"),
        "null_rows",
        F.bool_and(is_available).over(Window.partitionBy("model_name")).alias("usable"),
    )


def ablate_features(model: TreeModel, features_df: DataFrame) -> DataFrame:
    """Measure how much predictions change when each of the model's features is set to missing, one at a time.

    Rescoring the whole model for every feature would repeat nearly all the work. Instead, each task evaluates the
    trees once per Arrow batch, caches every node's value, and recomputes only the ancestors of the ablated feature's
    splits. Each batch is reduced to one row per feature.
    """
    require_features(model, features_df.columns)
    feature_names = model.feature_names
    trees = [_tree_to_dict(model, root) for root in model.roots]

    def evaluate(
        node: dict, columns: dict, cache: dict, ablated_feature: str | None = None
    ) -> np.ndarray | float:
        if "value" in node:
            return node["value"]
        if ablated_feature is not None and ablated_feature not in node["reads"]:
            return cache[node["id"]]
        if ablated_feature == node["feature"]:
            return evaluate(
                node["children"][0 if node["missing_left"] else 1],
                columns,
                cache,
                ablated_feature,
            )
        values = columns[node["feature"]]
        goes_left = (
            ~(values > node["split"])
            if node["missing_left"]
            else values <= node["split"]
        )
        result = np.where(
            goes_left,
            *(
                evaluate(child, columns, cache, ablated_feature)
                for child in node["children"]
            ),
        )
        if ablated_feature is None:
            cache[node["id"]] = result
        return result

    def compute_shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in feature_names
            }
            shifts = {name: np.zeros(batch.num_rows) for name in feature_names}
            for tree in trees:
                cache = {}
                baseline = evaluate(tree, columns, cache)
                for name in tree["reads"]:
                    shifts[name] += evaluate(tree, columns, cache, name) - baseline
            abs_shifts = np.abs(np.stack(list(shifts.values())))
            yield pa.record_batch(
                {
                    "feature_name": list(feature_names),
                    "scored": np.full(len(feature_names), batch.num_rows),
                    "changed": (abs_shifts > SHIFT_TOLERANCE).sum(axis=1),
                    "summed": abs_shifts.sum(axis=1),
                    "greatest": abs_shifts.max(axis=1, initial=0.0),
                }
            )

    inputs_df = features_df.selectExpr(
        *(f"double({name}) AS {name}" for name in feature_names)
    )
    schema = "feature_name string, scored bigint, changed bigint, summed double, greatest double"
    return (
        inputs_df.mapInArrow(compute_shifts, schema)
        .groupBy("feature_name")
        .agg(
            F.sum("scored").alias("rows_scored"),
            F.sum("changed").alias("rows_changed"),
            (F.sum("summed") / F.sum("scored")).alias("mean_abs_shift"),
            F.max("greatest").alias("max_abs_shift"),
        )
    )


def _tree_to_dict(model: TreeModel, node: Node) -> dict:
    """Convert a tree to dicts that executors can unpickle without this package. ``reads`` is a subtree's features."""
    if node.is_leaf:
        return {"value": node.leaf_value, "reads": set()}
    left, right = (_tree_to_dict(model, child) for child in model.children(node))
    return {
        "id": node.node_id,
        "feature": node.feature_name,
        "split": node.split_value,
        "missing_left": node.missing_left,
        "children": (left, right),
        "reads": {node.feature_name} | left["reads"] | right["reads"],
    }
