"""Start and stop streaming queries, and write each micro-batch to a table exactly once."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.session import LISTING_SETTINGS, LOCAL_MODE_SETTINGS, clone_session
from eventlake.storage import filesystem
from eventlake.tables.changes import pack_small_files
from eventlake.tables.pinned import CommitMetadata, SnapshotTable

# Commit metadata key for the ID of the last batch committed to a table.
BATCH = "batch"

# Directory where Spark's file sink logs a table's committed files.
_SINK_LOG = "_spark_metadata"

# Every batch adds files, so streams periodically compact the small files in their tables.
PACK_EVERY_BATCHES = 100

_BACKLOG_SETTINGS = {
    **LISTING_SETTINGS,
    # Scale a batch's task count, and thus its output file count, with input size rather than core count.
    "spark.sql.files.minPartitionNum": "4",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxPartitionBytes": "16m",
    # Each compaction of the file source log rewrites the name of every file ever read.
    "spark.sql.streaming.fileSource.log.compactInterval": "500",
    # Let consecutive streams reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Applies one batch to a table in exactly one commit, which must include the given metadata.
BatchWriter = Callable[[SnapshotTable, DataFrame, CommitMetadata], None]


@dataclass(frozen=True, kw_only=True)
class StreamConfig:
    """A streaming query's name, checkpoint location (``progress``) and trigger interval.

    With an interval, the query triggers a batch at that interval until stopped. Without one, it processes all
    available input and terminates.
    """

    name: str
    progress: str
    interval_seconds: float | None = None

    def __post_init__(self) -> None:
        if not self.name or not self.progress:
            raise ValueError("A stream needs a name and a progress location")
        if self.interval_seconds is not None and not self.interval_seconds > 0:
            raise ValueError("interval_seconds must be positive")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream`` with this query name, checkpoint location and trigger."""
        writer = stream.writeStream.queryName(self.name).option(
            "checkpointLocation", self.progress
        )
        if self.interval_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round(self.interval_seconds * 1_000)} milliseconds"
        )


def create_backlog_session(spark: SparkSession, progress: str) -> SparkSession:
    """Clone ``spark`` with settings that reduce per-batch overhead for streams over many small files.

    ``progress`` is a path on the file system that holds the streams' checkpoints. Stop the streams through this
    session and resume them in an equivalent one, as Spark must read their checkpoints with the same compaction interval.
    """
    is_local = filesystem.qualify_path(spark, progress).startswith("file:")
    return clone_session(
        spark, _BACKLOG_SETTINGS | (LOCAL_MODE_SETTINGS if is_local else {})
    )


def append_to_folder(
    stream: DataFrame,
    run: StreamConfig,
    location: str,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a stream that appends each row exactly once to a plain Parquet directory using Spark's file sink."""
    validate_sink_folder(stream.sparkSession, run.progress, location)
    return (
        run.writer(stream).format("parquet").partitionBy(*partition_by).start(location)
    )


def validate_sink_folder(spark: SparkSession, progress: str, location: str) -> None:
    """Raise `ValueError` unless the sink directory is new or was written by the stream with this checkpoint."""
    existing_names = filesystem.list_names(spark, location)
    if existing_names and _SINK_LOG not in existing_names:
        raise ValueError(
            f"{location} holds files that no stream wrote, and they would be hidden"
        )
    validate_checkpoint(
        spark, progress, location, get_last_batch_id(spark, f"{location}/{_SINK_LOG}")
    )


def stream_to_tables(
    stream: DataFrame,
    run: StreamConfig,
    steps: Mapping[SnapshotTable, BatchWriter],
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a stream that applies every batch to each table in ``steps``, in order, using its batch writer.

    ``prepare`` runs once per batch to do the work shared by the writers.

    Spark replays a batch if the query stopped before checkpointing it. Each table commits the batch ID together
    with its rows, so tables that have already committed the batch are skipped.
    """
    for table in steps:
        validate_checkpoint(
            table.spark, run.progress, table.location, table.marks.get(BATCH, -1)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_tables = [
            table for table in steps if table.marks.get(BATCH, -1) < batch_id
        ]
        batch_df = prepare(batch_df)
        for table in pending_tables:
            steps[table](table, batch_df, {BATCH: batch_id})
        if not pending_tables:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        if (batch_id + 1) % PACK_EVERY_BATCHES == 0:
            for table in steps:
                pack_small_files(table)

    return (
        run.writer(stream).outputMode(output_mode).foreachBatch(process_batch).start()
    )


def validate_checkpoint(
    spark: SparkSession, progress: str, table: str, table_batch: int
) -> None:
    """Raise `ValueError` if the checkpoint and table are out of sync, which would silently skip or duplicate rows.

    The table must contain every batch the stream committed, and none that it never started.
    """
    last_committed = get_last_batch_id(spark, f"{progress}/commits")
    last_started = get_last_batch_id(spark, f"{progress}/offsets")
    if not last_committed <= table_batch <= last_started:
        raise ValueError(
            f"{table} holds {table_batch + 1} batches, but the progress in {progress} records {last_committed + 1}. "
            "Restore the one that was lost, or start again with new locations for both."
        )


def get_last_batch_id(spark: SparkSession, log_folder: str) -> int:
    """Return the highest batch ID in a log directory with one file per batch, or -1 if there is none."""
    matches = (
        re.fullmatch(r"([0-9]+)(\.compact)?", name)
        for name in filesystem.list_names(spark, log_folder)
    )
    return max((int(match[1]) for match in matches if match), default=-1)


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has committed all currently available input."""
    # The first call can return after a source poll that started before the last file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def stop_streams(spark: SparkSession, name: str | None = None) -> None:
    """Stop the session's active query with the given name, or all of them if no name is given."""
    for query in spark.streams.active:
        if name in (None, query.name):
            query.stop()
