"""Unioning DataFrames so that they can share a single shuffle."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(
    label_column: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending ``label_column`` with each row's source name. Missing columns are null."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
