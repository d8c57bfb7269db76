"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from eventlake.llm.covering import find_hamming_edges
from eventlake.llm.links import reduce_to_star_edges
from eventlake.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    expected_component_ids,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_groups_match_brute_force_comparison(spark, sample_documents):
    texts = [doc["text"] for doc in sample_documents] + EDGE_CASE_TEXTS
    fingerprints = list(map(plain_fingerprint, texts))
    ids = list(range(len(texts)))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = expected_component_ids(ids, edges)
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, list(enumerate(texts))))
    )
    assert_same_rows(
        groups_df,
        [
            (n, f"{fingerprints[n]:016x}", component_ids[n], component_ids[n] == n)
            for n in ids
        ],
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 5])
def test_hamming_edges_connect_all_close_pairs_even_in_oversized_cells(
    spark, as_if_large, distance
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    values = {
        *centres,
        *(flip_random_bits(centre, rng.randint(1, 6)) for centre in centres),
    }
    values |= {flip_random_bits(centres[2], rng.randint(1, 5)) for _ in range(150)}
    values |= {rng.getrandbits(32) for _ in range(100)}
    signed = {value: value - (value >> 63 << 64) for value in values}
    expected_edges = [
        (signed[a], signed[b])
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= distance
    ]
    nodes = list(signed.values())
    edges_df = find_hamming_edges(
        spark.createDataFrame([(node,) for node in nodes], "node long"),
        distance,
        cell_size=8,
    )
    assert expected_component_ids(nodes, edges_df.collect()) == expected_component_ids(
        nodes, expected_edges
    )


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_edges_preserve_connected_components(edges):
    nodes, roots = reduce_to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    component_ids = expected_component_ids(list(range(-20, 21)), edges)
    assert dict(zip(nodes, roots, strict=True)) == {
        node: root for node, root in component_ids.items() if node != root
    }


def test_deduplication_keeps_one_complete_row_per_group(spark, either_size):
    first, second, third = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (7, first + " more"),
        (8, second),
        (None, third),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, rows + [(n, second) for n in range(10, 200)])
        )
    )
    assert_same_rows(
        deduplicated_df,
        with_conflicting_columns(
            documents(spark, [(5, first), (8, second), (None, third), (3, None)])
        ),
    )


def test_empty_table_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
