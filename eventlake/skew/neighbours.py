"""Approximate k-nearest-neighbour search using an inverted file (IVF) index.

The n points are clustered into about sqrt(n) cells around k-means centroids. An exhaustive search on a random sample
estimates how many of its nearest cells a query must probe to reach the target recall. Every point then probes that
many cells. The search is split into blocks of bounded size, and each block returns only its top candidates per query.
"""

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize

# Searching the sample exhaustively costs about as much as probing this many cells for every point.
SAMPLE_POINTS_PER_CELL = 8

_MAX_DISTANCES_PER_BATCH = 4_000_000
_BLOCK_KEYS = ["cell", "shard", "slice"]


def nearest_neighbours(
    points: DataFrame,
    count: int,
    *,
    recall: float = 0.97,
    block_size: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Find the ``count`` nearest other points for each row of ``points`` (a string ``id`` and a ``vector``).

    Returns ``id``, ``neighbour`` and their exact Euclidean ``distance``. The fraction of rows that are true
    nearest neighbours is approximately ``recall`` or higher.
    """
    points = materialize(points)
    if points.isEmpty():
        return points.select(
            "id", col("id").alias("neighbour"), lit(0.0).alias("distance")
        )
    index = _CellIndex(points, count, block_size, seed)
    neighbours = materialize(
        index.search(points, index.visits_needed(points, recall, seed))
    )
    # Fall back to an exhaustive search for points with too few neighbours in their probed cells.
    complete_ids = neighbours.groupBy("id").count().where(col("count") >= count)
    fallback_neighbours = index.search(
        materialize(points.join(complete_ids, "id", "left_anti")), index.cell_count
    )
    neighbours = neighbours.join(complete_ids, "id", "left_semi").unionByName(
        fallback_neighbours
    )
    return neighbours.select("id", "neighbour", "distance")


class _CellIndex:
    """An IVF index that assigns points to k-means cells and shards large cells at search time."""

    def __init__(
        self, points: DataFrame, count: int, block_size: int, seed: int
    ) -> None:
        self._count = count
        self._block_size = block_size
        # Any ``count + 1`` copies of a duplicate vector are enough for every query. Spark applies this window
        # limit in each task before the shuffle, so the duplicates never all land in one task.
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        members = materialize(
            points.withColumn("copy_no", duplicate_rank).where(
                col("copy_no") <= count + 1
            )
        )
        distinct_points = members.where(col("copy_no") == 1)
        self._centres = _fit_centroids(
            distinct_points, math.ceil(math.sqrt(distinct_points.count())), seed
        )
        self.cell_count = len(self._centres)
        self._members = materialize(
            members.select("id", "vector", self._nearest_cells(1)[0].alias("cell"))
        )

    def visits_needed(self, points: DataFrame, recall: float, seed: int) -> int:
        """Estimate the number of cells to probe for the target ``recall``, using a random sample of the points."""
        sample_fraction = (
            SAMPLE_POINTS_PER_CELL * self.cell_count / self._members.count()
        )
        sample = points.where(
            xxhash64(lit(seed), "id") / 2.0**64 + 0.5 <= sample_fraction
        )
        last_probe_index = (
            self.search(sample, self.cell_count)
            .agg(percentile("visit", recall))
            .first()[0]
        )
        return math.ceil(last_probe_index or 0) + 1

    def search(self, points: DataFrame, num_probes: int) -> DataFrame:
        """Find each point's nearest neighbours in its ``num_probes`` closest cells. ``visit`` is the probe index."""
        count = self._count
        queries = materialize(
            points.select(
                "*", posexplode(self._nearest_cells(num_probes)).alias("visit", "cell")
            )
        )
        bucket_counts = self._parts(queries, "slices").join(
            self._parts(self._members, "shards"), "cell"
        )
        lookup = SkewAwareLookup(bucket_counts, ["cell"], weight="slices")
        queries = lookup.join(queries).withColumns(
            {"slice": _hash_bucket("slices"), "shard": _explode_buckets("shards")}
        )
        members = lookup.join(self._members).withColumns(
            {"shard": _hash_bucket("shards"), "slice": _explode_buckets("slices")}
        )
        members = members.select(*_BLOCK_KEYS, "id", "vector").toDF(
            *_BLOCK_KEYS, "neighbour", "position"
        )
        candidates = (
            queries.select(*_BLOCK_KEYS, "id", "vector", "visit")
            .groupBy(*_BLOCK_KEYS)
            .cogroup(members.groupBy(*_BLOCK_KEYS))
            .applyInPandas(
                lambda left, right: _search_block(left, right, count),
                "id string, visit int, neighbour string, distance double",
            )
        )
        rank = row_number().over(
            Window.partitionBy("id").orderBy("distance", "neighbour")
        )
        return candidates.withColumn("place", rank).where(col("place") <= count)

    def _parts(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(F.count("*") / (2 * self._block_size)).alias(output_col)
        )

    def _nearest_cells(self, num_cells: int) -> Column:
        centroids = self._centres

        @pandas_udf("array<int>")
        def find_nearest_cells(vectors: pd.Series) -> pd.Series:
            chunks = np.array_split(
                np.stack(vectors),
                math.ceil(len(vectors) * len(centroids) / _MAX_DISTANCES_PER_BATCH),
            )
            rankings = (
                _ranking_distances(chunk, centroids).argsort(axis=1) for chunk in chunks
            )
            return pd.Series(
                [
                    cells
                    for ranking in rankings
                    for cells in ranking[:, :num_cells].astype(np.int32)
                ]
            )

        return find_nearest_cells("vector")


def _fit_centroids(points: DataFrame, num_cells: int, seed: int) -> np.ndarray:
    if num_cells == 1:
        return np.array([points.first()["vector"]])
    kmeans = KMeans(k=num_cells, initMode="random", maxIter=5, seed=seed)
    return np.array(
        kmeans.fit(
            points.select(array_to_vector("vector").alias("features"))
        ).clusterCenters()
    )


def _hash_bucket(bucket_count_col: str) -> Column:
    return pmod(xxhash64("id"), bucket_count_col)


def _explode_buckets(bucket_count_col: str) -> Column:
    return explode(sequence(lit(0), col(bucket_count_col) - 1))


def _ranking_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances minus each query's squared norm, which does not affect the ranking."""
    return (candidates**2).sum(axis=1) - 2 * queries @ candidates.T


def _search_block(
    queries: pd.DataFrame, members: pd.DataFrame, count: int
) -> pd.DataFrame:
    if queries.empty or members.empty:
        return pd.DataFrame()
    query_vectors = np.stack(queries["vector"])
    member_vectors = np.stack(members["position"])
    top_k = min(count + 1, len(member_vectors))
    member_idx = (
        _ranking_distances(query_vectors, member_vectors)
        .argpartition(top_k - 1, axis=1)[:, :top_k]
        .ravel()
    )
    query_idx = np.arange(len(query_vectors)).repeat(top_k)
    candidates = (
        queries[["id", "visit"]]
        .iloc[query_idx]
        .assign(
            neighbour=members["neighbour"].to_numpy()[member_idx],
            distance=np.linalg.norm(
                query_vectors[query_idx] - member_vectors[member_idx], axis=1
            ),
        )
    )
    return candidates[candidates["id"] != candidates["neighbour"]]
