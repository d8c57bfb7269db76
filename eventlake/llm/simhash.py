"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    lower,
    lpad,
    struct,
)
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from eventlake.llm.covering import find_hamming_edges
from eventlake.llm.links import with_connected_components
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize_as_parquet

HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle. Nulls and texts without words return 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    @arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += batch.size
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def group_near_duplicates(
    docs_df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``key``, ``fingerprint`` (16 hex digits), ``component_id`` (the group's smallest
    key) and ``kept`` (whether the row has that key). The search is exact, so no edge is missed. Fingerprints are
    deduplicated first, so a group of exact duplicates costs no more than one document.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows get the same result.
    ``component_id`` is null only if all of the group's keys are null.
    """
    fingerprints_df = materialize_as_parquet(
        docs_df.select(
            col(key).alias("id"), fingerprint(col(text), shingle_words).alias("node")
        )
    )
    nodes_df = materialize_as_parquet(
        fingerprints_df.groupBy("node").agg(
            F.min("id").alias("least_id"), count("*").alias("copies")
        )
    )
    components_df = with_connected_components(
        nodes_df, find_hamming_edges(nodes_df.select("node"), max_distance)
    )
    component_id = coalesce("component_id", "id")
    return (
        SkewAwareLookup(components_df.drop("least_id"), ["node"], weight="copies")
        .join(fingerprints_df, "left")
        .select(
            col("id").alias(key),
            lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs_df: DataFrame, *, key: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Keep the document with the smallest key in each group from `group_near_duplicates`, preserving all columns.

    Rows that share a key (including null) are kept if any of them is kept, then deduplicated by key and text.
    """
    keep_flags_df = (
        group_near_duplicates(docs_df, key=key, text=text, **options)
        .groupBy(col(key).alias("id"))
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    )
    duplicates = SkewAwareLookup(
        keep_flags_df.filter(~col("kept") | (col("rows") > 1)), ["id"], weight="rows"
    )
    keyed_df = docs_df.select(col(key).alias("id"), struct("*").alias("row"))
    unique_df = duplicates.join(keyed_df, "left_anti").select("row.*")
    if duplicates.rows.filter("kept").isEmpty():
        return unique_df
    return unique_df.union(
        duplicates.join(keyed_df)
        .filter("kept")
        .select("row.*")
        .dropDuplicates([key, text])
    )
