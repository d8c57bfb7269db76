"""Tests that sequence packing places every token exactly once with little padding."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlake.llm import jobs, tokenizing
from eventlake.llm.packing import assemble_sequences, pack_sequences
from eventlake.llm.packing_plan import nonnegative_least_squares, plan_sequences
from eventlake.llm.tokenizing import CachingEncoder, tokenize_and_chunk
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    ",",
    ".",
    "!",
    " ",
    "\n",
    " ",
    "́",
    "İ",
    "Σ",
    "7",
    "<|endoftext|>",
    "\x1f",
]


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(vocabulary, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    path = Path(vocabulary).with_name(name)
    encoder = CachingEncoder(path.read_text())
    tokenizer = Tokenizer.from_file(str(path))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    assert_token_ids_match()


def test_least_squares_reaches_constrained_optimum():
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 60))
    target = rng.standard_normal(20) + 1
    x = nonnegative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ x) @ matrix
    assert (
        x.min() >= 0
        and negative_gradient.max() < 1e-8
        and np.abs(negative_gradient[x > 0]).max() < 1e-8
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=40),
    st.sampled_from([3, 8, 256]),
)
def test_plan_assigns_every_chunk_exactly_once(counts, bins):
    planned_counts = Counter()
    for lengths, repeats in plan_sequences(np.array([0, *counts]), bins=bins):
        assert sum(lengths) <= len(counts) and repeats > 0
        for length in lengths:
            planned_counts[length] += repeats
    assert planned_counts == Counter(dict(enumerate(counts, 1)))


def test_plan_for_billions_of_chunks_has_few_patterns_and_high_utilization():
    lengths = np.arange(1, 4097)
    histogram = np.append(
        0, 1e10 * np.exp(-((np.log(lengths) - 6.6) ** 2) / 2) / lengths
    ).astype(np.int64)
    patterns = plan_sequences(histogram)
    assert len(patterns) < 20_000
    assert (
        histogram[1:] @ lengths / (4096 * sum(pattern.repeats for pattern in patterns))
        > 0.995
    )


def test_job_packs_every_token(spark, sample_dir, sample_documents, tokenizer):
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in jobs.packed_documents(spark, sample_dir).collect():
        by_doc[chunk.doc_id].append(chunk)
        by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    total_tokens = 0
    for doc in sample_documents:
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        offset = 0
        for chunk in sorted(by_doc[doc["doc_id"]]):
            assert chunk[1:5] == (
                offset,
                chunk.length,
                zlib.crc32(ids[offset : offset + chunk.length]),
                len(ids),
            )
            offset += chunk.length
        assert offset == len(ids)
        total_tokens += offset
    for chunks in by_sequence.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 4096
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert len(by_sequence) <= 1.005 * total_tokens / 4096 + 1


def test_assembled_sequences_preserve_token_ids(
    spark, as_if_large, vocabulary, tokenizer
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "the same short text")] * 200]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary,
        window=100,
        end_id=2,
    )
    packed_df = pack_sequences(with_conflicting_columns(chunks_df), 100)
    assert packed_df.columns == [
        *with_conflicting_columns(chunks_df).columns,
        "sequence_id",
        "offset",
    ]
    chunk_counts = Counter()
    for sequence in assemble_sequences(packed_df, 100, pad_id=9).collect():
        ids, num_tokens = np.frombuffer(sequence.ids, "<u4"), sum(sequence.lengths)
        assert (
            len(ids)
            == (num_tokens if num_tokens.bit_count() == 1 else 100)
            == num_tokens + sequence.padding
        )
        *chunks, padding = np.split(ids, np.cumsum(sequence.lengths))
        assert set(padding) <= {9}
        chunk_counts.update(map(tuple, chunks))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    assert chunk_counts == Counter(
        tuple(ids[start : start + 100])
        for ids in encoded
        for start in range(0, len(ids), 100)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.packing_layout(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_sequences(
            spark.createDataFrame([(0,), (None,), (9,), (8,)], "length long"), 8
        )
