"""Detect record boundaries so that one archive can be split across multiple tasks.

A payload can contain arbitrary bytes, including a nested archive, so a task cannot verify a boundary from its own
byte range alone. Tasks therefore emit candidate offsets, each with the offset of its successor. Valid records are
those reachable from offset 0. Pointer jumping finds them in a logarithmic number of steps: first within each
task's byte range, then across ranges using joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, sequence

from eventlake.llm.warc import records
from eventlake.session import get_shuffle_partitions
from eventlake.storage.scratch import materialize, materialize_as_parquet

_SEGMENT_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "exit": pa.int64()}
)


def find_verified_segments(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split the files in ``files_df`` (``path``, ``length``) into segments of verified records.

    Each segment spans ``offset`` to ``exit``, with at most one segment per byte range. Segments are contiguous from
    the start of a file to its end or its first corrupt record.
    """
    ranges_df = files_df.filter(col("length") > 0).select(
        "path",
        "length",
        explode(sequence(lit(0), col("length") - 1, lit(range_bytes))).alias("start"),
    )
    candidates_df = materialize_as_parquet(
        ranges_df.withColumn("stop", least(col("start") + range_bytes, "length"))
        .repartition(get_shuffle_partitions(files_df.sparkSession), "path", "start")
        .mapInArrow(_scan_ranges, "path string, offset long, exit long")
    )
    is_file_start = col("offset") == 0
    entry_offsets_df = candidates_df.select(
        "path", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    entries_df = candidates_df.join(entry_offsets_df, ["path", "offset"], "left_semi")
    entries_df = materialize(
        entries_df.withColumns({"jump": col("exit"), "reached": is_file_start})
    )

    max_file_bytes = files_df.agg(F.max("length")).first()[0] or 1
    for _ in range(((max_file_bytes - 1) // range_bytes).bit_length()):
        entries_df = materialize_as_parquet(_pointer_jumping_step(entries_df))
    return entries_df.filter("reached").select(*_SEGMENT_SCHEMA.names)


def _pointer_jumping_step(entries_df: DataFrame) -> DataFrame:
    """Propagate ``reached`` from each entry to its jump target, then double every jump distance."""
    targets_df = entries_df.filter("reached").select(
        "path", col("jump").alias("offset"), lit(True).alias("landed")
    )
    next_jumps_df = entries_df.select(
        "path", col("offset").alias("jump"), col("jump").alias("further")
    )
    return (
        entries_df.join(targets_df, ["path", "offset"], "left")
        .join(next_jumps_df, ["path", "jump"], "left")
        .select(
            *_SEGMENT_SCHEMA.names,
            col("further").alias("jump"),
            coalesce("landed", "reached").alias("reached"),
        )
    )


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for byte_range in batch.to_pylist():
            offsets, successors = (
                np.array(list(_find_candidate_offsets(**byte_range)), np.int64)
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                [
                    [byte_range["path"]] * len(offsets),
                    offsets,
                    _find_exit_offsets(offsets, successors),
                ],
                _SEGMENT_SCHEMA,
            )


def _find_candidate_offsets(
    path: str, length: int, start: int, stop: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, next_offset)`` for each well-formed record that starts in the byte range, in order."""
    stream, compressed = records.open_archive(path)
    with stream:
        magic = records.GZIP_MAGIC if compressed else records.WARC_MAGIC
        stream.seek(start)
        data = stream.read(stop - start + len(magic) - 1)
        match_pos = -1
        while (match_pos := data.find(magic, match_pos + 1)) >= 0:
            if next_offset := records.next_record_offset(
                stream, start + match_pos, length, compressed
            ):
                yield start + match_pos, next_offset


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset in each candidate's successor chain that is not a candidate in the same range."""
    indices = np.arange(len(offsets))
    successor_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[successor_indices] == successors, successor_indices, indices
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return successors[pointers]
