"""Tests that spherical cap filters find the same similar pairs as a brute-force comparison."""

import math
from itertools import product

import numpy as np
import pytest

from eventlake.llm import embeddings
from eventlake.llm.cap_filters import BLOCKS, CapFilters
from eventlake.llm.embeddings import group_similar_embeddings
from tests.comparing import assert_same_rows
from tests.llm.corpus import expected_component_ids, with_conflicting_columns
from tests.settings import overridden

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    filters = CapFilters(dimension=48, words=9, bar=0.3, codes=1, seed=1)
    [codebook] = filters.codebooks()
    blocks = codebook.T.reshape(BLOCKS, 9, 48)
    directions = np.array([sum(codewords) for codewords in product(*blocks)])
    assert np.allclose(np.linalg.norm(directions, axis=1), 1)
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((200, 48)))
    expected = set(zip(*np.nonzero(vectors @ directions.T >= 0.3), strict=True))
    assert (
        expected
        and set(zip(*filters.decode(vectors, [codebook]), strict=True)) == expected
    )


@pytest.mark.parametrize("size", [1_000, 10_000_000])
def test_meets_recall_at_threshold_with_few_filters_per_vector(size):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(size, 64, 0.9, 0.99, seed=0)
    vectors = l2_normalize(rng.standard_normal((500, 64)))
    decoded = (
        filters.decode(side, filters.codebooks())
        for side in (vectors, make_vectors_at_cosine(rng, vectors, 0.9))
    )
    left, right = (set(zip(*side, strict=True)) for side in decoded)
    assert len({row for row, _ in left & right}) >= 0.97 * 500
    assert len(left) / 500 < 200


def test_links_have_no_false_positives_and_high_recall(spark):
    rng = np.random.default_rng(2)
    centers = l2_normalize(rng.standard_normal((600, 64)))
    vectors = np.vstack(
        [
            centers,
            make_vectors_at_cosine(rng, centers[:300], 0.9001),
            make_vectors_at_cosine(rng, centers[300:], 0.8999),
        ]
    )
    link_counts = np.array(
        [
            row.n_links
            for row in group_similar_embeddings(table(spark, vectors))
            .orderBy("vec_id")
            .collect()
        ]
    )
    expected_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (
        link_counts <= expected_counts
    ).all() and link_counts.sum() >= 0.96 * expected_counts.sum()


def test_dense_cluster_link_counts_are_exact_across_core_and_tiles(spark, as_if_large):
    rng = np.random.default_rng(3)
    centers = l2_normalize(rng.standard_normal((100, 64)))
    cluster = np.vstack(
        [
            make_vectors_at_cosine(rng, centers[:1].repeat(60, axis=0), cosine)
            for cosine in (0.999, 0.98, 0.96)
        ]
    )
    arc = (
        np.cos(np.arange(8) * 0.25)[:, None] * np.eye(64)[0]
        + np.sin(np.arange(8) * 0.25)[:, None] * np.eye(64)[1]
    )
    vectors = np.vstack([centers, cluster, cluster[:5].repeat(10, axis=0), arc])
    is_similar = vectors @ vectors.T >= 0.9
    component_ids = expected_component_ids(
        list(range(len(vectors))), np.argwhere(is_similar).tolist()
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        result = group_similar_embeddings(
            with_conflicting_columns(table(spark, vectors * 3)),
            recall=0.9999,
            block_size=16,
        )
    assert_same_rows(
        result,
        [
            (n, int(is_similar[n].sum()) - 1, root, root == n)
            for n, root in component_ids.items()
        ],
    )


def test_near_duplicates_skip_pairwise_comparison(spark, monkeypatch):
    tiles, make_tiles = [], embeddings._tiles
    monkeypatch.setattr(
        embeddings, "_tiles", lambda *args: tiles.append(make_tiles(*args)) or tiles[0]
    )
    rng = np.random.default_rng(4)
    vectors = make_vectors_at_cosine(
        rng, l2_normalize(rng.standard_normal((1, 64))).repeat(1000, axis=0), 0.999
    )
    result = group_similar_embeddings(table(spark, vectors), block_size=10)
    assert_same_rows(result, [(n, 999, 0, n == 0) for n in range(1000)])
    assert tiles[0].count() < 1000


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (None, [2.0, 2.0]),
    ]
    rows += [(23, [-1.0, 0.0])] * 2
    expected = [(n, 0, n, True) for n in [*range(12), 22]] + [(23, 1, 23, True)] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert_same_rows(
        group_similar_embeddings(spark.createDataFrame(rows, VECTOR_SCHEMA)), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        group_similar_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )
