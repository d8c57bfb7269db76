"""Near-duplicate detection for embeddings: spherical-cap filters generate candidates, which are verified exactly.

Only ids take part in the join on filters. Each filter shared by several vectors is merged into a bucket keyed by its
minimum node id, so a dense cluster is compared in a few buckets rather than in each of its many filters. A pair is
counted only in its lowest shared bucket, which gives exact counts without materializing the pairs.

A very large group of near-duplicates would still have quadratic cost. However, by the triangle inequality, vectors
within half the threshold angle of the same centre form a clique. The edges of such a clique, called a *core*, are
counted without comparisons, and its members are compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from eventlake.llm.cap_filters import CapFilters
from eventlake.llm.links import reduce_to_star_edges, with_connected_components
from eventlake.session import get_shuffle_partitions
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize_as_parquet

_ROUNDING = 1e-9
_FINDING = pa.schema({"node": pa.int64(), "other": pa.int64(), "links": pa.int64()})


def group_similar_embeddings(
    rows: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.99,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group vectors into connected components, linking pairs with a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``key``, ``n_links`` (number of directly linked rows), ``component_id`` (the
    minimum key in the component) and ``kept`` (whether the row has that key). Similarity is computed in double
    precision and there are no false positives. A pair exactly at the threshold is found with probability ``recall``,
    more similar pairs with higher probability, and exact duplicates always. Buckets are compared in tiles of about
    ``block_size`` by ``block_size`` vectors, distributed across all tasks.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors
    of different lengths. Duplicate rows link to each other. ``component_id`` is null only if all its keys are null.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"The threshold must be in (0, 1] and the recall in (0, 1), not {threshold} and {recall}"
        )
    rows = rows.select(
        col(key).alias("id"),
        when(_is_finite_nonzero(col(vector)), col(vector)).alias("vector"),
    )
    distinct_vectors = materialize_as_parquet(
        rows.filter(col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("id").alias("least_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    num_vectors, dimension = distinct_vectors.agg(
        count("*"), F.max(size("vector"))
    ).first()
    filters = CapFilters.design(num_vectors, dimension or 1, threshold, recall, seed)
    members = _with_cores(
        distinct_vectors,
        _assign_buckets(distinct_vectors, filters),
        threshold,
        block_size,
    )
    verified_edges = _tiles(members, block_size).mapInArrow(
        partial(_verify_candidates, threshold), "node long, other long, links long"
    )
    edges = materialize_as_parquet(
        verified_edges.unionByName(_edges_within_cores(members))
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = (
        with_connected_components(distinct_vectors, edges)
        .join(degrees, "node", "left")
        .drop("node", "least_id")
    )
    component_id = coalesce("component_id", "id")
    return (
        SkewAwareLookup(components, ["vector"], weight="copies")
        .join(rows, "left")
        .select(
            col("id").alias(key),
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )


def _assign_buckets(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    """Assign ``buckets`` to each ``node`` that shares a filter: the minimum node id of each of its shared filters."""
    repartitioned = vectors.select("node", "vector").repartition(
        get_shuffle_partitions(vectors.sparkSession), "node"
    )
    filter_matches = materialize_as_parquet(
        repartitioned.mapInArrow(partial(_decode, filters), "node long, filter long")
    )
    shared_filters = (
        filter_matches.groupBy("filter")
        .agg(F.min("node").alias("bucket"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    memberships = SkewAwareLookup(shared_filters, ["filter"], weight="members").join(
        filter_matches
    )
    return materialize_as_parquet(
        memberships.groupBy("node").agg(collect_set("bucket").alias("buckets"))
    )


def _with_cores(
    vectors: DataFrame, buckets: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return bucketed vectors with ``core``: their lowest oversized bucket whose centre is close enough, or null."""
    bucket_sizes = (
        buckets.select(explode("buckets").alias("node")).groupBy("node").count()
    )
    oversized_buckets = vectors.join(
        bucket_sizes.filter(col("count") > block_size), "node"
    )
    centres = SkewAwareLookup(
        oversized_buckets.selectExpr("node AS bucket", "vector AS centre", "count"),
        ["bucket"],
        weight="count",
    )
    members = vectors.select("node", "copies", "vector").join(buckets, "node")
    cores = (
        centres.join(
            members.select("node", "vector", explode("buckets").alias("bucket"))
        )
        .filter(
            _cosine_similarity("vector", "centre")
            > math.sqrt((1 + threshold) / 2) + _ROUNDING
        )
        .groupBy("node")
        .agg(F.min("bucket").alias("core"))
    )
    return materialize_as_parquet(members.join(cores, "node", "left"))


def _cosine_similarity(left: str, right: str) -> Column:
    """Return the cosine similarity of two equal-length vectors, or null if doubles could overflow or underflow."""

    def dot(first: str, second: str) -> Column:
        terms = zip_with(first, second, lambda a, b: a.cast("double") * b)
        product = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return when(F.abs(product).between(1e-100, 1e100), product)

    return dot(left, right) / sqrt(dot(left, left) * dot(right, right))


def _edges_within_cores(members: DataFrame) -> DataFrame:
    core_members = members.filter(col("core").isNotNull()).select(
        "node", "copies", "core"
    )
    core_sizes = SkewAwareLookup(
        core_members.groupBy("core").agg(F.sum("copies").alias("rows")),
        ["core"],
        weight="rows",
    )
    return core_sizes.join(core_members).selectExpr(
        "node", "core AS other", "rows - copies AS links"
    )


def _tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split each bucket into blocks and co-locate the members of each tile, a block pair (``low``, ``high``).

    A bucket's largest core occupies the last blocks, which are not paired with each other.
    """
    memberships = members.withColumn("bucket", explode("buckets"))
    largest_core = F.max(when(col("core").isNotNull(), struct("count", "core"))).alias(
        "largest"
    )
    bucket_sizes = (
        memberships.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("size"), largest_core)
    )
    oversized_buckets = SkewAwareLookup(
        bucket_sizes.filter(col("size") > block_size), ["bucket"], weight="size"
    )
    core_size = zeroifnull("largest.count")
    in_core = col("core") == col("largest.core")
    non_core_blocks = coalesce(ceil((col("size") - core_size) / block_size), lit(1))
    core_blocks = ceil(core_size / block_size)
    node_hash = xxhash64("node")
    return (
        oversized_buckets.join(memberships, "left")
        .filter(non_core_blocks > 0)
        .withColumn(
            "block",
            when(in_core, non_core_blocks + pmod(node_hash, core_blocks)).otherwise(
                pmod(node_hash, non_core_blocks)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0),
                    when(in_core, non_core_blocks).otherwise(
                        non_core_blocks + core_blocks
                    )
                    - 1,
                )
            ),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("size", "largest", "partner")
        .repartition(
            get_shuffle_partitions(members.sparkSession), "bucket", "low", "high"
        )
        .sortWithinPartitions("bucket", "low", "high", "block")
    )


def _decode(
    filters: CapFilters, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codebooks = filters.codebooks()
    for batch in batches:
        matrix, norms = _as_matrix(batch["vector"])
        row_indices, filter_ids = filters.decode(matrix / norms[:, None], codebooks)
        yield pa.record_batch(
            {"node": batch["node"].take(row_indices), "filter": filter_ids}
        )


def _as_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix and its row norms. Rows are scaled losslessly by powers of two to avoid overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _verify_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs, emitting each linked node once with its degree and an edge to its root."""
    for batch, tile_offsets in _rebatch_by_tile(batches):
        matrix, norms = _as_matrix(batch["vector"])
        in_low = batch["block"].to_numpy() == batch["low"].to_numpy()
        in_high = batch["block"].to_numpy() == batch["high"].to_numpy()
        lengths = batch["vector"].value_lengths().to_numpy()
        cores = batch["core"].fill_null(-1).to_numpy()
        edge_batches = []
        for start, stop in pairwise(tile_offsets):
            low = start + np.flatnonzero(in_low[start:stop])
            high = start + np.flatnonzero(in_high[start:stop])
            is_match = (
                matrix[low] @ matrix[high].T / np.outer(norms[low], norms[high])
                >= threshold
            )
            is_match &= (low[:, None] < high) & (lengths[low, None] == lengths[high])
            is_match &= (cores[low, None] != cores[high]) | (cores[high] < 0)
            if is_match.any():
                edge_batches.append(
                    _build_edge_batch(
                        batch[start:stop], low - start, high - start, is_match
                    )
                )
        if edge_batches:
            yield pa.concat_batches(edge_batches)


def _build_edge_batch(
    tile: pa.RecordBatch, low: np.ndarray, high: np.ndarray, is_match: np.ndarray
) -> pa.RecordBatch:
    buckets = tile["buckets"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(tile)), tile["buckets"].value_lengths().to_numpy()
    )
    is_lower_bucket = buckets < tile["bucket"][0].as_py()
    _, bucket_indices, bucket_sizes = np.unique(
        buckets[is_lower_bucket], return_inverse=True, return_counts=True
    )
    membership = np.zeros((len(tile), len(bucket_sizes)), bool)
    membership[row_indices[is_lower_bucket], bucket_indices] = True
    membership = membership[:, bucket_sizes > 1].astype(np.float32)
    left, right = np.nonzero(is_match & (membership[low] @ membership[high].T == 0))
    left, right = low[left], high[right]

    copies = tile["copies"].to_numpy()
    degrees = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    parents = np.arange(len(tile))
    leaves, roots = reduce_to_star_edges(left, right)
    parents[leaves] = roots
    nodes = tile["node"].to_numpy()
    has_edges = degrees > 0
    return pa.record_batch(
        [
            nodes[has_edges],
            nodes[parents[has_edges]],
            degrees[has_edges].astype(np.int64),
        ],
        _FINDING,
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile is split, yielding each batch with the offsets of its complete tiles."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        tile_keys = np.column_stack(
            [batch[name].to_numpy() for name in ("bucket", "low", "high")]
        )
        tile_offsets = [
            0,
            *(
                np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1)) + 1
            ).tolist(),
        ]
        pending = batch[tile_offsets[-1] :]
        yield batch, tile_offsets
    if pending is not None:
        yield pending, [0, len(pending)]
