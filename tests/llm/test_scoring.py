"""Test document scores against a reference implementation of context-tree weighting (CTW)."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from eventlake.llm import jobs
from eventlake.llm.scoring import Scorer
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def get_bit_contexts(text, depth):
    """Yield (preceding bits of the same byte, preceding bytes in reverse order, bit) for each bit of the text."""
    data = b"\n" * depth + b" ".join(tokens(text))
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:n], data[offset - depth : offset][::-1], int(bits[n]))
            for n in range(8)
        )


def log_weighted(seen):
    """Compute the weighted log probability of (context, bit) pairs by recursing over the context tree."""
    counts, node_log_prob = [0, 0], 0.0
    for _, bit in seen:
        node_log_prob += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
    if not seen or not seen[0][0]:
        return node_log_prob
    children = defaultdict(list)
    for context, bit in seen:
        children[context[0]].append((context[1:], bit))
    return float(
        np.logaddexp(node_log_prob, sum(map(log_weighted, children.values())))
    ) - math.log(2)


def compute_baseline_score(text, token_counts):
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    words = tokens(text)
    return (
        len(words),
        sum(word in token_counts for word in words),
        sum(math.log10((token_counts[word] + 0.1) / smoothed_total) for word in words),
    )


@pytest.mark.parametrize("depth", [0, 3, 6])
def test_scores_match_reference_implementation(spark, as_if_large, depth):
    train_texts = [
        "The cat sat on the mat",
        "the cat  ate\tthe rat",
        "the cat sat on the mat",
        None,
        "Übung übt",
    ]
    eval_rows = list(
        enumerate([*train_texts, "the rat sat", "zebra 🙂\x00", " ", "THE CAT"])
    ) + [(None, "the"), (0, "cat")]
    observations = defaultdict(list)
    for text in train_texts:
        for prefix, context, bit in get_bit_contexts(text, depth):
            observations[prefix].append((context, bit))
    token_counts = Counter(word for text in train_texts for word in tokens(text))
    expected = []
    for doc_id, text in eval_rows:
        log_probs = [
            log_weighted([*observations[p], (c, bit)]) - log_weighted(observations[p])
            for p, c, bit in get_bit_contexts(text, depth)
        ]
        expected.append(
            (
                doc_id,
                *compute_baseline_score(text, token_counts),
                sum(log_probs) / math.log(10),
                -8 * np.mean(log_probs) / math.log(2),
            )
        )
    scorer = Scorer.fit(
        with_conflicting_columns(documents(spark, list(enumerate(train_texts)))),
        depth=depth,
    )
    assert_same_rows(
        scorer.score(with_conflicting_columns(documents(spark, eval_rows))), expected
    )
    continuations_df = spark.range(256).select(
        (col("id") + 256 * int.from_bytes(b"at the"[6 - depth :])).alias("gram")
    )
    assert sum(
        2**-row.bits for row in scorer.tree.code_lengths(continuations_df).collect()
    ) == pytest.approx(1)


def test_job_trains_on_90_percent_and_scores_all_documents(
    spark, sample_dir, sample_documents
):
    held_out = {
        doc["doc_id"]: zlib.crc32(b"%d" % doc["doc_id"]) % 10 == 0
        for doc in sample_documents
    }
    token_counts = Counter(
        word
        for doc in sample_documents
        if not held_out[doc["doc_id"]]
        for word in tokens(doc["text"])
    )
    rows = jobs.document_scores(spark, sample_dir).collect()
    assert_same_rows(
        [
            (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.base_score)
            for row in rows
        ],
        [
            (
                doc["doc_id"],
                held_out[doc["doc_id"]],
                *compute_baseline_score(doc["text"], token_counts),
            )
            for doc in sample_documents
        ],
    )
    assert {row.train_tokens for row in rows} == {token_counts.total()}
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 3


def test_scrambled_text_has_higher_bits_per_byte(spark):
    text = " ".join([generate_text(0, 50)] * 20)
    scrambled = "".join(random.Random(0).sample(text, len(text)))
    scores_df = Scorer.fit(documents(spark, [(0, text)])).score(
        documents(spark, [(0, text), (1, scrambled)])
    )
    original_bpb, scrambled_bpb = (
        row.bits_per_byte for row in sorted(scores_df.collect())
    )
    assert 3 * original_bpb < scrambled_bpb


def test_model_fit_on_empty_corpus_scores_eight_bits_per_byte(spark):
    scorer = Scorer.fit(documents(spark, []))
    scores_df = scorer.score(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))), block_bytes=50_000
    )
    expected = [
        (n, len(tokens(text)), 0, 8.0) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(
        scores_df.select("doc_id", "n_tokens", "n_known", "bits_per_byte"), expected
    )
    assert scorer.score(documents(spark, [])).collect() == []
