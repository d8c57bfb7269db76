"""Score texts with a byte-level context-tree model and a word-frequency baseline.

Both models grow with the corpus, so neither is broadcast. Texts are partitioned into blocks of bounded size. Each
block's distinct words and n-grams are joined to the models, and the block is scored with the resulting lookup table.
A word produces only one row per block, regardless of its frequency.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log10,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from eventlake.llm.batches import segment_sums, text_batch_slices
from eventlake.llm.context_tree import ContextTree
from eventlake.storage.scratch import materialize_as_parquet

# Additive smoothing for the baseline, applied to every word and to one extra entry for all out-of-vocabulary words.
SMOOTHING = 0.1

_COUNT_BATCH_BYTES = 2**24
_TOKENIZE_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class Scorer:
    """A context tree and a table of ``count`` per ``word``, with the total token count and vocabulary size.

    Texts are tokenized by lower-casing A-Z, splitting on ASCII whitespace and appending an end token. The tree models
    their UTF-8 bytes, with a space after each word and a newline as the end token. Null is treated as empty.
    """

    tree: ContextTree
    words: DataFrame
    train_tokens: int
    vocabulary: int

    @classmethod
    def fit(cls, docs_df: DataFrame, *, text: str = "text", depth: int = 3) -> "Scorer":
        """Fit on the full text of every row, including duplicates, with ``depth`` bytes of context."""
        texts_df = docs_df.select(coalesce(text, lit("")).alias("text"))
        partial_counts_df = texts_df.mapInArrow(
            partial(_count, depth), "word string, gram long, count long"
        )
        counts_df = materialize_as_parquet(
            partial_counts_df.groupBy("word", "gram").agg(F.sum("count").alias("count"))
        )
        words_df = counts_df.filter(col("word").isNotNull()).drop("gram")
        tree = ContextTree.fit(
            counts_df.filter(col("gram").isNotNull()).drop("word"), depth
        )
        return cls(
            tree,
            words_df,
            *words_df.agg(zeroifnull(F.sum("count")), count("*")).first(),
        )

    def score(
        self,
        docs_df: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        block_bytes: int = 2**24,
    ) -> DataFrame:
        """Return one row of scores per input row, including rows with null or duplicate keys.

        The columns are ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``
        (the text's log10 probability under the baseline and the tree), and the tree's ``bits_per_byte``. A model
        fitted on an empty corpus gives eight bits per byte.
        """
        depth = len(self.tree.levels) - 1
        texts_df = docs_df.select(
            col(key).alias("id"), coalesce(text, lit("")).alias("text")
        )
        total_bytes = texts_df.agg(
            zeroifnull(F.sum(octet_length("text") + 16))
        ).first()[0]
        n_blocks = max(
            total_bytes // block_bytes + 1,
            docs_df.sparkSession.sparkContext.defaultParallelism,
        )
        # Salt with the input partition id: it is stable across task retries and spreads even identical rows.
        block = pmod(xxhash64("id", spark_partition_id()), lit(n_blocks)).cast("int")
        blocks = (
            texts_df.withColumn("block", block)
            .repartitionById(n_blocks, "block")
            .groupBy("block")
        )

        words_df = blocks.applyInArrow(_distinct_words, "block int, word string")
        ngrams_df = blocks.applyInArrow(
            lambda texts: _distinct_grams(texts, depth), "block int, gram long"
        )
        code_lengths_df = self.tree.code_lengths(ngrams_df.select("gram").distinct())
        lookup_df = words_df.join(self.words, "word").unionByName(
            ngrams_df.join(code_lengths_df, "gram"), allowMissingColumns=True
        )

        id_type = texts_df.schema["id"].dataType.simpleString()
        totals_df = blocks.cogroup(
            lookup_df.repartitionById(n_blocks, "block").groupBy("block")
        ).applyInArrow(
            lambda texts, lookup: _score_block(texts, lookup, depth),
            f"id {id_type}, n_tokens long, n_known long, log_counts double, n_bytes long, bits double",
        )
        smoothed_total = self.train_tokens + SMOOTHING * (self.vocabulary + 1)
        return totals_df.select(
            col("id").alias(key),
            "n_tokens",
            "n_known",
            (col("log_counts") - col("n_tokens") * log10(lit(smoothed_total))).alias(
                "base_score"
            ),
            (-col("bits") * log10(lit(2.0))).alias("score"),
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )


def _tokenize_batches(*batches: pa.Array) -> Iterator[pa.ListArray]:
    """Tokenize texts in small batches. The end token is the empty string."""
    for texts in (
        batch[bounds]
        for batch in batches
        for bounds in text_batch_slices(batch, _TOKENIZE_BATCH_BYTES)
    ):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        space_terminated = pc.binary_join_element_wise(
            trimmed, "", pc.if_else(pc.equal(trimmed, ""), "", " ")
        )
        yield pc.ascii_split_whitespace(space_terminated)


def _flatten_tokens(token_batches: Iterable[pa.ListArray]) -> pa.ChunkedArray:
    return pa.chunked_array([tokens.flatten() for tokens in token_batches])


def _extract_byte_ngrams(
    tokens: pa.ListArray, depth: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the n-gram ending at each byte, and each text's byte count. Texts are left-padded with newlines."""
    width = 4 if depth < 4 else 8
    padded = pc.binary_join_element_wise(
        "\n" * width, pc.binary_join(tokens, " "), "\n", ""
    )
    sizes = pc.binary_length(padded).to_numpy().astype(np.int64)
    windows = np.ndarray(
        sizes.sum() - width, f">u{width}", padded.buffers()[2], offset=1, strides=1
    )
    in_text = np.ones(len(windows) + width, bool)
    in_text[(np.cumsum(sizes) - sizes)[:, None] + np.arange(width)] = False
    return (
        pa.array((windows & (256 ** (depth + 1) - 1))[in_text[width:]]),
        sizes - width,
    )


def _count(depth: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"word": pa.string(), "gram": pa.int64(), "count": pa.int64()})
    for batch in batches:
        for bounds in text_batch_slices(batch["text"], _COUNT_BATCH_BYTES):
            token_batches = list(_tokenize_batches(batch["text"][bounds]))
            words, counts = _flatten_tokens(token_batches).value_counts().flatten()
            yield pa.record_batch([words, pa.nulls(len(words)), counts], schema)
            for tokens in token_batches:
                ngrams, counts = (
                    _extract_byte_ngrams(tokens, depth)[0].value_counts().flatten()
                )
                yield pa.record_batch([pa.nulls(len(ngrams)), ngrams, counts], schema)


def _distinct_words(block: pa.Table) -> pa.Table:
    words = _flatten_tokens(_tokenize_batches(*block["text"].chunks)).unique()
    return pa.table({"block": pa.repeat(block["block"][0], len(words)), "word": words})


def _distinct_grams(block: pa.Table, depth: int) -> pa.Table:
    batches = [
        _extract_byte_ngrams(tokens, depth)[0].unique()
        for tokens in _tokenize_batches(*block["text"].chunks)
    ]
    ngrams = pa.chunked_array(batches).unique().cast(pa.int64())
    return pa.table(
        {"block": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
    )


def _score_block(block: pa.Table, lookup: pa.Table, depth: int) -> pa.Table:
    word_counts = lookup.select(["word", "count"]).drop_null()
    code_lengths = lookup.select(["gram", "bits"]).drop_null().combine_chunks()
    oov_index = len(word_counts)
    log_counts = np.log10(np.append(word_counts["count"].to_numpy(), 0) + SMOOTHING)
    token_batches = list(_tokenize_batches(*block["text"].chunks))
    indices = pc.index_in(_flatten_tokens(token_batches), word_counts["word"])
    scored_batches = []
    for tokens in token_batches:
        n_tokens = tokens.value_lengths().to_numpy().astype(np.int64)
        batch_indices = indices[: n_tokens.sum()].fill_null(oov_index).to_numpy()
        indices = indices[n_tokens.sum() :]
        ngrams, n_bytes = _extract_byte_ngrams(tokens, depth)
        bits = (
            code_lengths["bits"]
            .take(pc.index_in(ngrams, code_lengths["gram"].cast(ngrams.type)))
            .to_numpy()
        )
        totals = {
            "n_tokens": n_tokens,
            "n_known": segment_sums(
                (batch_indices != oov_index).astype(np.int64), n_tokens
            ),
            "log_counts": segment_sums(log_counts[batch_indices], n_tokens),
            "n_bytes": n_bytes,
            "bits": segment_sums(bits, n_bytes),
        }
        scored_batches.append(pa.table(totals))
    return pa.concat_tables(scored_batches).add_column(0, "id", block["id"])
