"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration draws a new pseudo-random ordering and merges every node into the lowest-ordered node it is known to
reach. This removes a constant fraction of the nodes on any graph, so the iteration count is logarithmic in graph size.
Following edges transitively within each batch, not only to direct neighbours, removes far more nodes and reduces skew
from high-degree nodes.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.keys import join_salted, with_salt
from monthcast.llm.workers import map_batches
from monthcast.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node in ``links``.

    ``links`` is an edge list with long columns ``a`` and ``b``. Each component is identified by one of its node ids.
    Every iteration is materialised to shared storage.
    """
    merge_history = []
    for seed in count():
        hashed_edges = links.filter(F.col("a") != F.col("b")).select(
            "a",
            "b",
            *(
                F.xxhash64(F.lit(seed), endpoint).alias(f"order_{endpoint}")
                for endpoint in "ab"
            ),
        )
        local_roots = materialize(
            map_batches(
                hashed_edges, _find_local_components, "a long, b long, order long"
            ),
            "reached",
        )
        if local_roots.isEmpty():
            break
        merges = local_roots.groupBy(F.col("a").alias("node")).agg(
            F.min_by("b", "order").alias("component")
        )
        merge_history.append(materialize(merges, "merges"))
        links = _relabel_endpoint(
            _relabel_endpoint(local_roots, "a", merge_history[-1]).distinct(),
            "b",
            merge_history[-1],
        ).distinct()

    components = (
        merge_history.pop()
        if merge_history
        else local_roots.select(F.col("a").alias("node"), F.col("b").alias("component"))
    )
    for earlier_merges in reversed(merge_history):
        later_merges = components.select(
            F.col("node").alias("component"), F.col("component").alias("later")
        )
        joined = join_salted(
            with_salt(earlier_merges, "node"), later_merges, ["component"], "left"
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def _relabel_endpoint(links: DataFrame, endpoint: str, merges: DataFrame) -> DataFrame:
    return (
        links.join(merges.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("component", endpoint)
    )


def _find_local_components(links: pa.RecordBatch) -> list:
    """Return each node in the batch, the lowest-ordered node it reaches within the batch, and that root's sort key."""
    endpoints = np.concatenate([links["a"], links["b"]])
    sort_keys, first_indices, node_indices = np.unique(
        np.concatenate([links["order_a"], links["order_b"]]), True, True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    a, b = node_indices.reshape(2, -1)
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return [nodes, nodes[parent], sort_keys[parent]]
