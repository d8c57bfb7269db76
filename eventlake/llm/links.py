"""Connected components of near-duplicate graphs, computed without enumerating all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from eventlake.skew.components import connected_components
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one from each non-root node to its component's minimum node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parents[is_leaf]]


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in the component, to nodes that may represent several rows.

    ``nodes`` has one row per distinct value: its ``node`` key, row count (``copies``) and minimum id (``least_id``).
    ``edges`` pairs the keys ``node`` and ``other``. Isolated single-row nodes, usually the majority, are dropped.
    """
    roots = connected_components(edges, "node", "other")
    node_to_root = roots.unionByName(
        roots.select("root", col("root").alias("node")).distinct()
    )
    members = materialize(
        nodes.join(node_to_root, "node", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .withColumn("root", coalesce("root", "node"))
    )
    components = members.groupBy("root").agg(
        F.min("least_id").alias("component_id"), count("*").alias("nodes")
    )
    return (
        SkewAwareLookup(components, ["root"], weight="nodes")
        .join(members)
        .drop("root", "nodes")
    )
