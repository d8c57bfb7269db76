"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size rather than with its diameter, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize, materialize_as_parquet


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Roots have no row of their own."""
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        # A checkpoint would propagate Spark's size estimate, which each join squares until planning stalls.
        edges = materialize_as_parquet(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        SkewAwareLookup(min_neighbours, ["root"])
        .join(edges, "left")
        .select("node", coalesce("least", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        SkewAwareLookup(_min_neighbours(edges), ["node"])
        .join(edges)
        .select(
            explode(array("node", "root")).alias("node"), col("least").alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("points_down"), count("*").alias("links")
    )
    return degrees.filter((col("points_down") == 1) & (col("links") > 1)).isEmpty()
