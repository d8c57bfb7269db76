"""Tests for sort-based exact deduplication, checked against a dictionary-based reference."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from eventlake.llm import exact_copies, jobs, jobs_sql
from eventlake.llm.exact_copies import (
    drop_exact_duplicates,
    group_exact_duplicates,
    ignore_case_and_spacing,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

HOT_TEXT = "the same notice, on half of all pages"
ROWS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS * 2,
            *(
                HOT_TEXT if n % 2 else f"{HOT_TEXT} and number {n % 290}"
                for n in range(1000)
            ),
        ]
    )
)


def expected_groups(choose):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    return [
        (
            doc_id,
            choose(ids),
            len(ids),
            doc_id == choose(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.exact_duplicate_documents(spark, sample_dir)
    assert_matches_sql(result, sample_dir, jobs_sql.EXACT_DUPLICATE_DOCUMENTS)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_partitions(spark, keep, choose):
    assert_same_rows(
        group_exact_duplicates(
            with_conflicting_columns(documents(spark, ROWS)), keep=keep
        ),
        expected_groups(choose),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns: original_hash(*columns) % (1 if len(columns) == 1 else 2**62),
    )
    assert_same_rows(
        group_exact_duplicates(documents(spark, ROWS)), expected_groups(min)
    )


def test_hot_key_is_spread_across_range_partitions(spark):
    df = spark.range(4000).select("id", lit(HOT_TEXT).alias("content"))
    partition_sizes = [
        row["count"]
        for row in exact_copies._partition_by_range(df)
        .groupBy("range")
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 1000


def test_deduplication_preserves_original_text_and_columns(spark):
    rows = [
        (1, " Hello  World"),
        (1, " Hello  World"),
        (2, "hello world"),
        (None, "alone"),
        (3, None),
        (4, " "),
    ]
    rows += [(None, "b"), (9, "b")]
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, rows)),
        normalise=ignore_case_and_spacing,
    )
    expected = [(1, " Hello  World"), (None, "alone"), (3, None), (9, "b")]
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(documents(spark, expected))
    )


def test_empty_input_returns_no_groups(spark):
    assert group_exact_duplicates(documents(spark, [])).collect() == []
