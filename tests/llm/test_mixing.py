"""Tests that source mixing respects the target entropy, epoch limit and token budget."""

import math
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from eventlake.llm.mixing import (
    MixtureConfig,
    mix_sources,
    compute_source_weights,
    estimate_token_count,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

SOURCE_SIZES = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}
SOURCE_DOC_COUNTS = {"web": 1500, "books": 300, "code": 60, None: 30}


def weights(spark, config):
    totals_df = spark.createDataFrame(
        list(SOURCE_SIZES.items()), "source string, tokens long"
    )
    return compute_source_weights(totals_df, config).collect()


def corpus(spark):
    sources = [
        source for source, count in SOURCE_DOC_COUNTS.items() for _ in range(count)
    ]
    rows = [(n, source, 1 + n % 40) for n, source in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, source string, n long")


def test_exponent_achieves_target_entropy(spark):
    rows = weights(spark, MixtureConfig(target_entropy=1.5, max_epochs=1000))
    assert -sum(row.weight * math.log2(row.weight) for row in rows) == pytest.approx(
        1.5, abs=1e-5
    )
    normalizer = sum(size ** rows[0].exponent for size in SOURCE_SIZES.values())
    assert [row.weight for row in rows] == pytest.approx(
        [row.tokens**row.exponent / normalizer for row in rows]
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = weights(spark, MixtureConfig(target_entropy=2, max_epochs=3))
    assert 2.999 < max(row.weight * 1_000_000 / row.tokens for row in rows) <= 3


def test_clamps_exponent_and_rejects_infeasible_budget(spark):
    assert weights(spark, MixtureConfig(target_entropy=0))[0].exponent == 1
    assert (
        weights(spark, MixtureConfig(target_entropy=5, max_epochs=1000))[0].exponent
        == 0
    )
    with pytest.raises(ValueError, match="cannot give a budget"):
        weights(spark, MixtureConfig(budget=4_000_001))


def test_samples_budget_in_epochs_of_shuffled_blocks(spark, either_size):
    docs = corpus(spark)
    samples = (
        mix_sources(
            docs, MixtureConfig(budget=30_000, block_tokens=100), tokens=col("n")
        )
        .orderBy("position")
        .collect()
    )
    assert all(0 <= sample.position <= 1 for sample in samples)
    for source, count in SOURCE_DOC_COUNTS.items():
        source_samples = [sample for sample in samples if sample.doc.source == source]
        assert (
            abs(
                sum(sample.doc.n for sample in source_samples)
                - source_samples[0].weight * 30_000
            )
            <= 20.5
        )
        doc_counts = Counter(sample.doc.doc_id for sample in source_samples)
        assert (
            max(doc_counts.values())
            - (min(doc_counts.values()) if len(doc_counts) == count else 0)
            <= 1
        )
        assert max(doc_counts.values()) <= 4
        blocks = [
            block
            for block, _ in groupby(
                (sample.epoch, sample.block) for sample in source_samples
            )
        ]
        assert len(blocks) == len(set(blocks))
    code_samples = [sample for sample in samples if sample.doc.source == "code"]
    first_epoch, second_epoch = (
        [sample.block for sample in code_samples if sample.epoch == epoch]
        for epoch in (0, 1)
    )
    assert sorted(first_epoch) == sorted(second_epoch) and first_epoch != second_epoch


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_samples(docs, seed):
        samples_df = mix_sources(
            docs, MixtureConfig(seed=seed, block_tokens=100), tokens=col("n")
        )
        return sorted(samples_df.select("doc.doc_id", "epoch").collect())

    assert (
        collect_samples(corpus(spark).repartition(3), 0)
        == collect_samples(corpus(spark), 0)
        != collect_samples(corpus(spark), 1)
    )


def test_single_source_is_returned_unchanged(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "no id")]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("source", lit(None).cast("string"))
    )
    assert_same_rows(mix_sources(docs).select("doc.*"), docs)
    expected_counts = [(len((text or "").encode().split()) + 1,) for _, text in rows]
    assert_same_rows(docs.select(estimate_token_count(col("text"))), expected_counts)


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(corpus(spark).limit(0), tokens=col("n")).collect() == []
