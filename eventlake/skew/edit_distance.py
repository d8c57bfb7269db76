"""Exact edit-distance similarity join that finds each string's best-ranked match without comparing all pairs.

If a string is split into d + 1 segments, d edits leave at least one segment intact, shifted by a bounded offset
(Li et al., "PASS-JOIN", 2011). Only strings that share a segment at about the same position are compared.

A frequent segment such as 'ROAD' can produce too many candidates. Those strings are matched on deletion variants
instead: two strings within d edits become equal when up to d characters are deleted from each (Bocek et al.,
"Fast Similarity Search in Large Dictionaries", 2007). This needs more join keys per string, but their number
depends only on its length. Each segment uses the cheaper strategy, so the work per string is bounded regardless
of group size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    floor,
    inline,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventlake.session import get_shuffle_partitions
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize

# Strings that share a segment are compared in shards of about this size.
SHARD_SIZE = 64


def find_best_fuzzy_matches(
    df: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """For each row, find the best-ranked preceding row in its group with ``text`` within ``max_distance`` edits.

    Rows are ordered by ``rank``, then ``text``. Returns ``keys`` and both rows, as the structs ``probe`` and
    ``entry``. Edit distance is measured in code points.
    """
    entries = materialize(df.select(*keys, struct("rank", "text").alias("entry")))
    group_bounds = entries.groupBy(*keys).agg(
        F.min("entry").alias("_first"), F.max("entry").alias("_last")
    )
    entries = SkewAwareLookup(
        group_bounds.filter(col("_first") != col("_last")), keys
    ).join(entries)
    probes = entries.filter(col("entry") > col("_first")).select(
        *keys, col("entry").alias("probe")
    )
    entries = entries.filter(col("entry") < col("_last")).select(*keys, "entry")
    return (
        _generate_candidates(probes, entries, keys, max_distance)
        .filter(
            (col("entry") < col("probe"))
            & (levenshtein("probe.text", "entry.text", max_distance) >= 0)
        )
        .groupBy(*keys, "probe")
        .agg(F.min("entry").alias("entry"))
    )


def _generate_candidates(
    probes: DataFrame, entries: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    blocking_keys = [*keys, "_length", "_piece_no", "_piece"]
    entry_segments = entries.withColumns(
        {
            "_length": F.length("entry.text"),
            "_piece_no": explode(lit(list(range(max_distance + 1)))),
        }
    ).withColumn("_piece", _piece(col("entry.text"), max_distance, lit(0)))
    probe_segments = (
        probes.select("*", inline(_segment_offsets(max_distance)))
        .withColumn("_length", F.length("probe.text") - col("_longer_by"))
        .withColumn("_piece", _piece(col("probe.text"), max_distance, col("_shift")))
        .filter(col("_piece").isNotNull())
    )
    large_blocks = SkewAwareLookup(
        entry_segments.groupBy(*blocking_keys)
        .count()
        .filter(col("count") > SHARD_SIZE),
        blocking_keys,
    )
    entry_segments = large_blocks.join(entry_segments, "left")
    probe_segments = large_blocks.join(probe_segments, "left")
    block_size = coalesce("count", lit(1))
    num_shards = ceil(block_size / SHARD_SIZE)
    is_hot = (num_shards > 1) & (
        block_size > F.pow("_length", max_distance) / math.factorial(max_distance)
    )

    sharded_entries = entry_segments.filter(~is_hot).withColumn(
        "_shard", pmod(xxhash64("entry"), num_shards)
    )
    replicated_probes = probe_segments.filter(~is_hot).withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    pairs = replicated_probes.join(
        sharded_entries.hint("merge"), [*blocking_keys, "_shard"]
    ).select(*keys, "probe", "entry")
    if not large_blocks.count:
        return pairs
    return pairs.union(
        _match_by_deletions(
            probe_segments.filter(is_hot),
            entry_segments.filter(is_hot),
            keys,
            max_distance,
        )
    )


def _piece(text: Column, max_distance: int, shift: Column) -> Column:
    """Return the substring of ``text`` at segment ``_piece_no`` of an entry of ``_length``, offset by ``shift``."""
    length = col("_length")
    segment_index = col("_piece_no")
    start = floor(length * segment_index / (max_distance + 1)).cast("int") + shift
    end = floor(length * (segment_index + 1) / (max_distance + 1)).cast("int") + shift
    return when(
        (length >= 0) & (start >= 0) & (end <= F.length(text)),
        text.substr(start + 1, end - start),
    )


def _segment_offsets(max_distance: int) -> Column:
    """Return the offsets at which a probe can contain an intact segment of an entry.

    Segment i has at most i edits before it and at most ``max_distance`` - i after it.
    """
    offsets = range(-max_distance, max_distance + 1)
    offset_structs = [
        f"named_struct('_longer_by', {length_diff}, '_piece_no', {segment_index}, '_shift', {shift})"
        for length_diff in offsets
        for segment_index in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_distance - segment_index
    ]
    return expr(f"array({', '.join(offset_structs)})")


def _match_by_deletions(
    probes: DataFrame, entries: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Generate candidate pairs by joining probes and entries on their deletion variants.

    Entries that differ only in their deleted characters need the same edits, so only the best-ranked is kept.
    """
    best_entries = (
        _generate_deletion_variants(entries, keys, "entry", max_distance)
        .groupBy("_hash", "_left", "_places", F.length("entry.text"), *keys)
        .agg(F.min("entry").alias("entry"))
    )
    probe_variants = _generate_deletion_variants(probes, keys, "probe", max_distance)
    return probe_variants.join(
        best_entries.hint("merge"), ["_hash", "_left", *keys]
    ).select(*keys, "probe", "entry")


def _generate_deletion_variants(
    df: DataFrame, keys: Sequence[str], column: str, max_distance: int
) -> DataFrame:
    """Generate every variant of each string with up to ``max_distance`` characters deleted.

    ``_left`` holds the remaining text and ``_places`` the deletion positions. A position past the end is a no-op.
    """
    distinct_df = (
        df.select(*keys, column)
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, column)
        .distinct()
    )
    variants = distinct_df.withColumns(
        {"_left": col(f"{column}.text"), "_places": lit([1])}
    )
    for _ in range(max_distance):
        position = explode(sequence(element_at("_places", -1), F.length("_left") + 1))
        variants = variants.withColumn("_place", position).withColumns(
            {
                "_left": overlay("_left", lit(""), "_place", 1),
                "_places": array_append("_places", col("_place")),
            }
        )
    # Variants often share a prefix, so sorting is much faster with a hash as the leading key.
    return variants.withColumn("_hash", xxhash64("_left"))
