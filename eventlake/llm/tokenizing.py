"""Tokenize text into chunks of token IDs using a ``tokenizers`` vocabulary file."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from eventlake.llm.batches import text_batch_slices

ID_BYTES = 4

_BYTES_AT_ONCE = 2**22
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 500
_PROBE = " The  cat,\tthe dog.\n\nIt's 12 o'clock (été). "
_IDS = pa.list_(pa.uint32())
_ENCODED_WORD = pa.schema({"word": pa.string(), "ids": _IDS})


class CachingEncoder:
    """Tokenizer wrapper that caches token IDs per word, which is much faster than encoding full texts.

    Caching is only correct if the tokenizer discards whitespace and splits letters from punctuation. This is
    checked against a sample string, and incompatible tokenizers fall back to full-text encoding.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._remembered = _ENCODED_WORD.empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, without added special tokens, truncation or padding."""
        return (
            self._word_by_word(texts)
            if self._has_separate_words
            else self._whole(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _has_separate_words(self) -> bool:
        return self._word_by_word(pa.array([_PROBE])) == self._whole(pa.array([_PROBE]))

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings], _IDS
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = words.values.dictionary_encode()
        parts = pc.ascii_split_whitespace(
            pc.replace_substring_regex(
                dict_array.dictionary, "([a-z])([.,])$", r"\1 \2"
            )
        )
        return _concat_ids_by_group(
            words,
            _concat_ids_by_group(parts, self._look_up(parts.values)).take(
                dict_array.indices
            ),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        dict_array = words.dictionary_encode()
        # Build the hash table on the requested words, which are far fewer than the cached ones.
        match_indices = pc.index_in(self._remembered["word"], dict_array.dictionary)
        hits = match_indices.drop_null().to_numpy()
        cached_ids = self._remembered["ids"].filter(match_indices.is_valid())
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        ids = pa.concat_arrays(
            [*cached_ids.chunks, self._learn(dict_array.dictionary.take(misses))]
        )
        return ids.take(
            np.argsort(np.append(hits, misses))[dict_array.indices.to_numpy()]
        )

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words and append them to the cache as a new Arrow chunk to avoid copying existing entries."""
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = pa.chunked_array(map(self._encode_words, batches), _IDS).combine_chunks()
        if len(words) and len(self._remembered) < _REMEMBERED_WORDS:
            self._remembered = pa.concat_tables(
                [self._remembered, pa.table([words, ids], schema=_ENCODED_WORD)]
            )
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


def _concat_ids_by_group(groups: pa.ListArray, ids: pa.ListArray) -> pa.ListArray:
    """Concatenate token IDs within each group, given one ID list per flattened element of ``groups``."""
    return pa.ListArray.from_arrays(ids.offsets.take(groups.offsets), ids.values)


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_file: str,
    *,
    window: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of at most ``window`` tokens.

    Returns one row per chunk: ``key``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (packed little-endian uint32 values). Null and empty texts produce one chunk containing only ``end_id``.
    Each row is a separate document, even if keys are duplicated. Only the driver needs ``tokenizer_file``.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one token, not {window}")
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        encoder = tokenizer_bc.value.setdefault(
            "encoder", CachingEncoder(tokenizer_bc.value["definition"])
        )
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], _BYTES_AT_ONCE):
                yield _split_into_chunks(
                    batch["id"][row_slice],
                    encoder.encode(batch["text"][row_slice]),
                    window,
                    end_id,
                )
            pa.default_memory_pool().release_unused()

    input_df = docs_df.select(
        col(key).alias("id"), coalesce(text, lit("")).alias("text")
    )
    id_type = input_df.schema["id"].dataType.simpleString()
    chunks_df = input_df.mapInArrow(
        tokenize_batches,
        f"id {id_type}, start long, length long, doc_tokens long, ids binary",
    )
    return chunks_df.withColumnRenamed("id", key)


def _split_into_chunks(
    keys: pa.Array, ids: pa.ListArray, window: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = ids.value_lengths().to_numpy().astype(np.int64) + 1
    terminated_ids = np.insert(
        ids.flatten().to_numpy(), np.cumsum(doc_lengths - 1), end_id
    ).astype("<u4", copy=False)
    chunk_counts = -(-doc_lengths // window)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    start = (
        np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
    ) * window
    length = np.minimum(window, doc_lengths[doc_idx] - start)
    offsets = (np.append(0, np.cumsum(length)) * ID_BYTES).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(doc_idx),
        [None, pa.py_buffer(offsets), pa.py_buffer(terminated_ids)],
    )
    columns = {
        "id": keys.take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_lengths[doc_idx],
        "ids": packed,
    }
    return pa.record_batch(columns)
