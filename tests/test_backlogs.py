"""Test backlogs of many small files in a session without the recommended settings."""

import pytest
from pyspark import TaskContext

from eventlake.functions.clock import SECONDS_PER_DAY
from eventlake.plans.common import INCREMENTAL_LOAD_CUTOFF
from eventlake.session import DEFAULT_SETTINGS
from eventlake.streaming.runner import create_backlog_session
from eventlake.tables.pinned import SnapshotTable, describe_files, escape_glob
from tests import made_up

FILE_COUNT = 200


@pytest.fixture(scope="module")
def backlog_dir(tmp_path_factory):
    """Create a backlog of synthetic files, half of which land before the incremental load cutoff."""

    def build_landing_file_row(index):
        ts = int(INCREMENTAL_LOAD_CUTOFF.timestamp()) - index % 2 * SECONDS_PER_DAY
        text = f"asset,ts,value,comments\n40117,{ts},0.5,\n{index},{ts},0.25,\n"
        return (
            f"year=2023/month=10/day=31/events-20231031_000000-s{index:05}.csv",
            made_up.at(ts),
            text,
        )

    tables = {name: [] for name in made_up.SCHEMAS} | {
        "landing_files": [*map(build_landing_file_row, range(FILE_COUNT))]
    }
    return made_up.write_tables(tmp_path_factory.mktemp("backlog"), tables)


@pytest.fixture
def untuned(spark):
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, DEFAULT_SETTINGS):
        session.conf.unset(key)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
    return session


def count_launched_tasks(spark):
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().taskAttemptId())
        .first()
    )


def test_backlog_session_preserves_caller_settings(untuned, tmp_path):
    caller_settings = {
        "spark.sql.files.minPartitionNum": "7",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    for key, value in caller_settings.items():
        untuned.conf.set(key, value)
    assert (
        caller_settings.items()
        <= create_backlog_session(untuned, str(tmp_path)).conf.getAll.items()
    )


def test_small_write_returns_same_file_metadata_as_scan_without_extra_job(
    spark, tmp_path
):
    df = spark.range(0, 9, numPartitions=3).filter("id > 3")
    table = SnapshotTable.create(spark, str(tmp_path / "odd [name] 5% é"), df.schema)
    tasks_before = count_launched_tasks(spark)
    written_files = table.write(df)
    assert count_launched_tasks(spark) - tasks_before == 4
    assert [file.row_count for file in written_files] == [2, 3]
    assert written_files == describe_files(
        spark.read.parquet(escape_glob(table.data_root)), table.data_root, []
    )
