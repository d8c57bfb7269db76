"""Tests for skew-aware operators: correctness against brute force and hot key distribution across tasks."""

import math
import random
import statistics
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullifzero, rank, when, zeroifnull

from eventlake.session import GROUP_VALUES_KEY
from eventlake.skew.components import connected_components
from eventlake.skew.edit_distance import find_best_fuzzy_matches
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.skew.median import exact_medians
from eventlake.skew.neighbours import nearest_neighbours
from eventlake.skew.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from eventlake.skew.sampling import stratified_sample
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    to_row_tuples,
    max_rows_per_task,
)
from tests.failures import losing_executors
from tests.settings import overridden


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where a third have key 0 and a tenth of the rest have a null key."""
    return spark.range(0, 3_000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, 0, IF(id % 10 = 1, NULL, id % 700)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_null_safe_join(skewed, either_size, how):
    lookup_df = skewed.groupBy("key").count().filter("key IS NULL OR key < 400")
    renamed_df = lookup_df.toDF("other", "count")
    expected_df = skewed.join(
        renamed_df, col("key").eqNullSafe(col("other")), how
    ).drop("other")
    assert_same_rows(SkewAwareLookup(lookup_df, ["key"]).join(skewed, how), expected_df)


def test_lookup_above_broadcast_threshold_salts_hot_key(skewed, as_if_large):
    joined_df = SkewAwareLookup(skewed.groupBy("key").count(), ["key"]).join(skewed)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max_rows_per_task(joined_df) < 1_000


def test_lookup_salts_unmatched_hot_key(skewed, as_if_large):
    key_counts_df = skewed.groupBy("key").count()
    joined_df = SkewAwareLookup(
        key_counts_df.filter("key > 0"), ["key"], weight="count", sizes=key_counts_df
    ).join(skewed, "left")
    assert joined_df.count() == 3_000 and max_rows_per_task(joined_df) < 1_000


def test_lookup_salts_null_keys_missing_from_key_counts(skewed, as_if_large):
    df = skewed.withColumn("key", nullifzero("key"))
    joined_df = SkewAwareLookup(
        df.dropna().groupBy("key").count(), ["key"], weight="count"
    ).join(df, "left")
    assert joined_df.count() == 3_000 and max_rows_per_task(joined_df) < 1_000


def test_running_aggregates_match_window_functions(skewed, either_size):
    df = skewed.dropna().withColumn(
        "value", when(col("id") % 7 > 0, F.hash("id") % 100)
    )
    value = col("value")
    ordered_window = Window.partitionBy("key").orderBy("id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
    total = zeroifnull(F.sum(value).over(preceding_window))
    expected_df = df.select(
        "*",
        total,
        F.max(value).over(preceding_window),
        F.min(value).over(following_window),
    )
    aggregates = {
        "total": sum_before(value),
        "high": max_before(value),
        "low": min_after(value),
    }
    assert_same_rows(
        with_running_aggregates(df, ["key"], ["id"], **aggregates), expected_df
    )


def test_salts_and_ranges_are_deterministic_after_executor_loss(
    spark, skewed, as_if_large
):
    df = skewed.dropna()
    key_window = Window.partitionBy("key")
    with losing_executors(spark):
        with_counts_df = SkewAwareLookup(df.groupBy("key").count(), ["key"]).join(df)
        ranked_rows = to_row_tuples(
            with_running_aggregates(
                with_counts_df, ["key"], ["id"], before=sum_before(lit(1))
            )
        )
    assert_same_rows(
        ranked_rows,
        df.select(
            "*",
            F.count("*").over(key_window),
            rank().over(key_window.orderBy("id")) - 1,
        ),
    )


@pytest.mark.parametrize("limit", ["3", "100000"])
def test_medians_are_exact_with_and_without_range_narrowing(spark, limit):
    rng = random.Random(1)
    groups = {
        "smooth, even": [rng.random() for _ in range(30_000)],
        "long tail, odd": [rng.lognormvariate(0, 20) for _ in range(9_001)],
        "two camps": [0.0] * 5_000 + [1e9] * 5_000,
        "gap in the middle": [
            rng.random() + 10 * (index % 2) for index in range(10_000)
        ],
        "tied middle": [rng.choice([0.5, rng.random()]) for _ in range(10_000)],
        None: [-1.0, 2.0, 4.0, 8.0],
        "single": [3.0],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    with overridden(spark, {GROUP_VALUES_KEY: limit}):
        medians_df = exact_medians(df, ["key"], "value")
    assert set(to_row_tuples(medians_df)) == {
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    }


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    nodes = random.Random(2).sample(range(100_000), 50_000)
    path = nodes[:33_000]
    star = nodes[33_000:-10]
    cycle = nodes[-10:]
    edges = [*zip(path, path[1:], strict=False), *((max(star), leaf) for leaf in star)]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        (-1, -1),
        (-2, None),
        *edges[:9],
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        components_df,
        [
            (node, root)
            for root, *members in map(sorted, (path, star, cycle))
            for node in members
        ],
    )


def test_stratified_sample_has_exact_size_regardless_of_partitioning(
    skewed, either_size
):
    df = skewed.withColumn("key", col("key") % 50)
    sample = to_row_tuples(stratified_sample(df, ["key"], 10, seed=1))
    stratum_sizes = Counter(key for _, key in to_row_tuples(df))
    assert Counter(key for _, key in sample) == {
        key: math.ceil(size / 10) for key, size in stratum_sizes.items()
    }
    assert len(set(sample)) == len(sample) and set(sample) <= set(to_row_tuples(df))
    assert_same_rows(
        stratified_sample(df.union(df).repartition(5), ["key"], 10, seed=1), sample
    )


def test_samples_with_different_seeds_are_independent_and_uniform(spark):
    df = spark.range(20_000).withColumn("key", lit("only"))
    first_ids, second_ids = (
        {row[0] for row in to_row_tuples(stratified_sample(df, ["key"], 10, seed))}
        for seed in (1, 2)
    )
    assert 140 < len(first_ids & second_ids) < 260
    assert all(
        140 < count < 260
        for count in Counter(row_id // 2_000 for row_id in first_ids).values()
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[column + 1] + 1,
                    previous_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_distance", [1, 3])
def test_best_fuzzy_matches_equal_brute_force_search(spark, max_distance):
    rng = random.Random(3)

    def generate_word(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    groups = [{generate_word("abé🔧", 0, 10) for _ in range(4)} for _ in range(1_500)]
    groups += [{generate_word("abcdefghijkl", 4, 6) + "ROAD" for _ in range(600)}]
    groups += [{generate_word("abcdefghij", 2, 4) for _ in range(400)}]
    groups += [{generate_word("abc", 6, 6) + " UPPER HIGH STREET" for _ in range(150)}]
    rows, expected = [], []
    for key, words in enumerate(groups):
        ranked_words = sorted((rng.randrange(20), text) for text in sorted(words))
        for index, probe in enumerate(ranked_words):
            rows.append((key, *probe))
            candidates = (
                text
                for _, text in ranked_words[:index]
                if edit_distance(text, probe[1]) <= max_distance
            )
            expected += [(key, probe[1], text) for text in islice(candidates, 1)]
    matches_df = find_best_fuzzy_matches(
        spark.createDataFrame(rows, "key int, rank int, text string"),
        ["key"],
        max_distance,
    )
    assert_same_rows(
        matches_df.select("key", "probe.text", "entry.text").toDF(
            "key", "probe", "entry"
        ),
        expected,
    )


def search(spark, vectors, **options):
    rows = [(str(index), vector) for index, vector in enumerate(vectors.tolist())]
    neighbours_df = nearest_neighbours(
        spark.createDataFrame(rows, "id string, vector array<double>"), 5, **options
    )
    return [
        (int(point), int(neighbour), distance)
        for point, neighbour, distance in to_row_tuples(neighbours_df)
    ]


def test_nearest_neighbours_meet_target_recall_across_many_cells(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(5, 24))[rng.integers(5, size=1_500)] + rng.normal(
        scale=0.3, size=(1_500, 24)
    )
    vectors[:500] = vectors[0]
    neighbours = search(spark, vectors, block_size=40)
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    fifth_nearest = np.sort(distances, axis=1)[:, 5]
    pairs = {
        (point, neighbour) for point, neighbour, _ in neighbours if point != neighbour
    }
    assert Counter(point for point, _ in pairs) == dict.fromkeys(range(1_500), 5)
    assert all(
        distance == pytest.approx(distances[point, neighbour])
        for point, neighbour, distance in neighbours
    )
    assert (
        np.mean(
            [
                distance <= fifth_nearest[point] + 1e-12
                for point, _, distance in neighbours
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize(("points", "block_size"), [(1, 100), (4, 100), (9, 2)])
def test_every_point_gets_k_neighbours_or_all_other_points(spark, points, block_size):
    neighbours = search(
        spark,
        np.random.default_rng(5).normal(size=(points, 3)),
        block_size=block_size,
        recall=0.1,
    )
    assert (
        len({row[:2] for row in neighbours})
        == len(neighbours)
        == points * min(5, points - 1)
    )
