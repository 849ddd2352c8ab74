"""Refitting a stored model's leaf values on current labels, without changing its splits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.sql_text import double_literal
from monthcast.models.scoring import require_features
from monthcast.models.trees import TreeModel
from monthcast.sources.small import create_small_df
from monthcast.storage import materialize

_TREES_PER_CHECKPOINT = 25


@dataclass(frozen=True)
class RefitResult:
    """The refitted model and the training row count of each leaf, keyed by node id."""

    model: TreeModel
    row_counts: dict[int, int]

    def leaf_table(self, spark: SparkSession) -> DataFrame:
        leaves = (self.model.nodes[node_id] for node_id in self.row_counts)
        rows = (
            (leaf.node_id, leaf.tree_no, self.row_counts[leaf.node_id], leaf.leaf_value)
            for leaf in leaves
        )
        return create_small_df(
            spark,
            "node_id bigint, tree_no int, row_count bigint, leaf_value double",
            rows,
        )


def refit_leaves(
    model: TreeModel, training_df: DataFrame, label: str = "Y_DIFF", decay: float = 0.9
) -> RefitResult:
    """Update each leaf value toward the mean residual of its labelled rows, one tree at a time.

    ``decay`` is the weight of the old leaf value; leaves with no rows are unchanged. Each tree is fitted to the
    residuals of the refitted trees before it. Features and leaf assignments are computed only once: rows with the
    same leaf assignments are pre-aggregated, so each tree needs only one small aggregation over that narrow table.
    """
    require_features(model, training_df.columns)
    leaf_columns = model.reached_leaves()
    grouped_by_leaves = (
        training_df.filter(F.col(label).isNotNull())
        .withColumns(leaf_columns)
        .groupBy(*leaf_columns)
    )
    residuals_df = grouped_by_leaves.agg(
        F.count("*").alias("weight"), F.expr(f"sum(double({label})) AS residual")
    )

    leaf_values, row_counts = {}, {}
    for tree_index, (root, leaf_column) in enumerate(
        zip(model.roots, leaf_columns, strict=True)
    ):
        if tree_index % _TREES_PER_CHECKPOINT == 0:
            residuals_df = materialize(residuals_df, "refit")
        # Safe to collect: at most one row per leaf of this tree.
        leaf_sums = (
            residuals_df.groupBy(leaf_column)
            .agg(F.sum("weight"), F.sum("residual"))
            .collect()
        )
        leaf_stats = {
            leaf_index: (count, residual / count)
            for leaf_index, count, residual in leaf_sums
        }
        leaves = list(model.leaves(root))
        for leaf_index, leaf in enumerate(leaves):
            count, mean_residual = leaf_stats.get(leaf_index, (0, 0.0))
            row_counts[leaf.node_id] = count
            leaf_values[leaf.node_id] = (
                decay * leaf.leaf_value + (1 - decay) * mean_residual
                if count
                else leaf.leaf_value
            )
        values_sql = ", ".join(
            double_literal(leaf_values[leaf.node_id]) for leaf in leaves
        )
        residuals_df = residuals_df.withColumn(
            "residual",
            F.expr(f"residual - weight * array({values_sql})[{leaf_column}]"),
        )
    return RefitResult(model.with_leaf_values(leaf_values), row_counts)
