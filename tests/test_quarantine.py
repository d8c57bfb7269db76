"""Tests for splitting rows into valid and quarantined outputs."""

from pyspark.sql.functions import col

from eventlake.tables.quarantine import write_with_quarantine
from tests.comparing import assert_same_rows


def test_quarantine_write_is_single_pass_without_buffering_rows(
    spark, tmp_path, database
):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    original_conf = session.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", database)
    try:
        valid_df, quarantined_df = write_with_quarantine(
            session.range(100), col("id") % 2 == 0, str(tmp_path / "rows")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    [job_id] = sc.statusTracker().getJobIdsForGroup(database)
    [stage_id] = sc.statusTracker().getJobInfo(job_id).stageIds
    assert (
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).peakExecutionMemory() == 0
    )
    assert_same_rows(valid_df, [(row_id,) for row_id in range(0, 100, 2)])
    assert_same_rows(quarantined_df, [(row_id,) for row_id in range(1, 100, 2)])
    assert session.conf.getAll == original_conf
    assert not session.catalog.listTables("global_temp")
