"""End-to-end CLI tests covering feed generation, ingestion, reports and sandboxes."""

import re
from functools import partial

import pytest

from eventlake.cli import main
from eventlake.streaming import runner
from eventlake.tables.changes import pack_small_files
from eventlake.tables.pinned import SnapshotTable
from tests.made_up import write_landing_file


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_cli


def test_generate_ingest_report_and_clone(spark, run, tmp_path, database):
    landing_dir = tmp_path / "landing"
    table_args = ["--table", f"{database}.events", "--location", tmp_path / "events"]
    run(
        "generate",
        landing_dir,
        "--start",
        "2019-10-01T23:00",
        "--hours",
        2,
        "--first-asset",
        8,
        "--assets",
        3,
    )
    assert "holds 7200 events" in run(
        "ingest",
        landing_dir,
        *table_args,
        "--progress",
        tmp_path / "progress",
        "--once",
    )

    run("report", "daily", *table_args, "--output", tmp_path / "daily")
    assert spark.read.parquet(str(tmp_path / "daily")).count() == 3 * 2
    assert run("report", "greatest-asset-hourly", *table_args).count(" 9|") == 2

    sandbox_args = [
        "--sandbox",
        f"{database}_user",
        "--sandbox-root",
        tmp_path / "users",
    ]
    assert "The clone has 0 left" in run(
        "try-delete", *table_args, *sandbox_args, "--asset", 10
    )
    assert {
        row.asset_number for row in spark.table(f"{database}_user_events").collect()
    } == {"8", "9"}
    assert "own" in run(
        "check-clone", next((tmp_path / "users").glob("*/clones/events"))
    )


def test_ingestion_resumes_after_start_over(run, tmp_path, database):
    feed_args = [tmp_path / "landing", "--table", f"{database}.events"]
    old_path_args = [
        "--location",
        tmp_path / "events",
        "--progress",
        tmp_path / "progress",
    ]
    run("generate", feed_args[0], "--hours", 1)
    run("ingest", *feed_args, *old_path_args, "--once")
    assert "Wrote 1 new hours" in run("generate", feed_args[0], "--hours", 2)
    output = run(
        "start-over",
        *feed_args,
        *old_path_args,
        "--new-location",
        tmp_path / "e2",
        "--new-progress",
        tmp_path / "p2",
    )
    assert (
        "holds 7200 events" in output
        and f"No longer used: {old_path_args[1]} and {old_path_args[3]}" in output
    )
    run("generate", feed_args[0], "--hours", 3)
    assert "holds 10800" in run(
        "ingest",
        *feed_args,
        "--location",
        tmp_path / "e2",
        "--progress",
        tmp_path / "p2",
        "--once",
    )


def test_watch_maintains_table_and_compacts_small_files(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "PACK_EVERY_BATCHES", 3)
    monkeypatch.setattr(
        runner, "pack_small_files", partial(pack_small_files, max_small_files=1)
    )
    for index in range(3):
        write_landing_file(
            tmp_path / "landing", f"{index}.csv", f"header\n7,{index},0.5\n7,0,0.5\n"
        )
    path_args = [
        "--location",
        tmp_path / "distinct",
        "--progress",
        tmp_path / "progress",
    ]
    run(
        "watch",
        tmp_path / "landing",
        "--stream",
        "distinct",
        *path_args,
        "--max-files-per-batch",
        1,
        "--once",
    )
    assert [
        file.row_count
        for file in SnapshotTable(spark, str(tmp_path / "distinct")).files
    ] == [3]
    assert "sensor_value" in run("show", tmp_path / "distinct")


def test_audit_reports_missing_hours_in_landing_zone(run, tmp_path):
    for hour, text in [("00", "header"), ("01", ""), ("04", "header")]:
        write_landing_file(tmp_path, f"events-20231005_{hour}0000-s00001.csv", text)
    assert re.findall(r"s00001.* (\d+)\|", run("audit", "missing-hours", tmp_path)) == [
        "2"
    ]


def test_report_raises_on_missing_location(run, tmp_path, database):
    with pytest.raises(FileNotFoundError):
        run(
            "report",
            "daily",
            "--table",
            f"{database}.events",
            "--location",
            tmp_path / "mistyped",
        )


def test_runs_job_by_name(run, awkward_dir):
    assert "greatest_asset" in run("run", "event_table_profile", awkward_dir)


def test_run_help_lists_jobs(run, capsys):
    with pytest.raises(SystemExit):
        run("run", "--help")
    assert "approx_heavy_assets" in capsys.readouterr().out
