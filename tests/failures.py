"""Fault injection helpers for testing job recovery."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from threading import Event
from unittest.mock import patch

from pyspark.sql import SparkSession

from eventlake.tables.pinned import SnapshotTable


def delete_last_checkpoint_commit(checkpoint_dir: Path) -> None:
    """Simulate a stream that stopped after writing its last batch but before committing it to the checkpoint."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def failing_commit(number: int) -> Iterator[None]:
    """Make the n-th table commit (1-based) in the context fail before it takes effect."""
    original_commit = SnapshotTable.commit
    commit_counter = count(1)

    def fail_once(*args, **kwargs):
        if next(commit_counter) == number:
            raise ConnectionError("storage went away")
        original_commit(*args, **kwargs)

    with patch.object(SnapshotTable, "commit", fail_once):
        yield


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Repeatedly simulate executor loss in a local session by dropping all shuffle output and cached blocks.

    Each Spark job is affected at most once, so none exhausts its retries. Fails on exit if no loss was injected.
    """
    status_tracker = spark.sparkContext.statusTracker()
    java_context = spark.sparkContext._jsc
    stop_event = Event()
    scheduler = java_context.sc().dagScheduler()
    block_manager = java_context.env().blockManager()

    def inject_executor_losses() -> int:
        affected_jobs, loss_count = set(), 0
        while not stop_event.wait(0.02):
            if (
                active_jobs := status_tracker.getActiveJobsIds()
            ) and affected_jobs.isdisjoint(active_jobs):
                scheduler.workerRemoved(
                    "only worker",
                    block_manager.shuffleServerId().host(),
                    "lost for a test",
                )
                for rdd_id in java_context.getPersistentRDDs():
                    block_manager.removeRdd(rdd_id)
                affected_jobs = {*active_jobs, *status_tracker.getActiveJobsIds()}
                loss_count = loss_count + 1
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        loss_count = pool.submit(inject_executor_losses)
        try:
            yield
        finally:
            stop_event.set()
    assert loss_count.result() > 0
