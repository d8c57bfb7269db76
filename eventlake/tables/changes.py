"""Copy-on-write row-level operations on snapshot tables. Each rewrites only the affected files and commits once."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, when

from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize
from eventlake.tables.pinned import DataFile, CommitMetadata, SnapshotTable

SMALL_FILE_BYTES = 4 * 1024 * 1024
MAX_SMALL_FILES = 200


def append(
    table: SnapshotTable, df: DataFrame, marks: CommitMetadata | None = None
) -> None:
    """Append rows to the table."""
    table.commit(add=table.write(table.arranged(df)), marks=marks)


def overwrite_table(table: SnapshotTable, df: DataFrame) -> None:
    """Atomically replace the table's contents."""
    table.commit(add=table.write(table.arranged(df)), remove=table.files)


def delete_where(table: SnapshotTable, condition: Column) -> int:
    """Delete the rows matching a deterministic condition and return the number deleted.

    As in SQL, rows where the condition is null are kept. Nothing is written if no rows match.
    """
    affected_files = table.files_holding(table.scan().filter(condition))
    return rewrite_files(
        table, affected_files, lambda df: df.filter(~condition.eqNullSafe(True))
    )


def update_where(
    table: SnapshotTable, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Update the rows matching a deterministic condition, evaluating assignments against the original row."""
    updated_columns = {
        name: when(condition, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    rewrite_files(
        table,
        table.files_holding(table.scan().filter(condition)),
        lambda df: df.withColumns(updated_columns),
    )


def merge(
    table: SnapshotTable,
    changes: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame, DataFrame], DataFrame],
    marks: CommitMetadata | None = None,
) -> None:
    """Replace the existing rows that match ``changes`` on ``keys`` with ``resolve(matched_rows, changes)``.

    For a partitioned table, the merge key must determine the partition and ``changes`` must include the partition
    columns. Only the partitions present in ``changes`` are scanned.
    """
    if not table.files:
        append(table, resolve(table.read(), changes), marks)
        return
    changes = materialize(changes)
    key_lookup = SkewAwareLookup(
        changes.groupBy(*keys).agg(count("*").alias("_changed")),
        keys,
        weight="_changed",
    )
    affected_files = table.files_holding(
        key_lookup.join(table.scan(table.files_in_partitions(changes)), "left_semi")
    )
    existing_df = key_lookup.join(table.read(affected_files), "left")
    is_matched = isnotnull("_changed")
    resolved_df = resolve(existing_df.filter(is_matched).drop("_changed"), changes)
    merged_df = (
        existing_df.filter(~is_matched)
        .drop("_changed")
        .unionByName(table.arranged(resolved_df))
    )
    table.commit(add=table.write(merged_df), remove=affected_files, marks=marks)


def upsert(
    table: SnapshotTable,
    df: DataFrame,
    keys: Sequence[str],
    marks: CommitMetadata | None = None,
) -> None:
    """Insert rows, replacing any existing rows with the same key."""
    merge(table, df, keys, lambda _, new_df: new_df, marks)


def pack_small_files(
    table: SnapshotTable, max_small_files: int = MAX_SMALL_FILES
) -> None:
    """Compact the small files in each partition that has more than ``max_small_files`` of them."""
    small_files = [file for file in table.files if file.size_bytes < SMALL_FILE_BYTES]
    counts_by_partition = Counter(file.partition for file in small_files)
    files_to_compact = [
        file
        for file in small_files
        if counts_by_partition[file.partition] > max_small_files
    ]
    rewrite_files(
        table, files_to_compact, lambda df: df.hint("rebalance", *table.partition_by)
    )


def rewrite_files(
    table: SnapshotTable,
    files: Sequence[DataFile],
    transform: Callable[[DataFrame], DataFrame],
    marks: CommitMetadata | None = None,
) -> int:
    """Rewrite ``files``, if any, by applying ``transform`` to their rows. Return the net number of rows removed."""
    initial_row_count = table.row_count
    if files:
        table.commit(
            add=table.write(transform(table.read(files))), remove=files, marks=marks
        )
    return initial_row_count - table.row_count
