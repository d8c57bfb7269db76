"""Tests for shallow and deep clones, clone modifications and sandboxes."""

from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from eventlake.storage import filesystem
from eventlake.tables import catalog
from eventlake.tables.changes import append
from eventlake.tables.pinned import SnapshotTable
from eventlake.tables.sandbox import (
    Sandbox,
    current_user_database,
    run_asset_delete_trial,
)
from tests.comparing import assert_same_rows

ROWS = [
    ("1", 0.1, 1),
    ("2", 0.2, 1),
    (None, None, 1),
    ("2", 0.2, 2),
    ("2", 0.2, 2),
    ("3", 0.3, 3),
]
SCHEMA = "asset_number string, sensor_value double, day int"


def is_asset(asset_number):
    return col("asset_number") == asset_number


def snapshot_files(directory: Path):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@pytest.fixture
def lake(tmp_path):
    """Return a directory path that requires escaping in a URI."""
    return tmp_path / "the lake 100%"


@pytest.fixture
def source(spark, lake, database):
    catalog.create_database(spark, database)
    daily_partitioned_df = spark.createDataFrame(ROWS, SCHEMA).repartition("day")
    catalog.save_table(
        daily_partitioned_df, f"{database}.source", str(lake / "source"), ["day"]
    )
    return f"{database}.source"


@pytest.fixture
def shared(spark, lake):
    df = spark.createDataFrame(ROWS, SCHEMA)
    table = SnapshotTable.create(spark, str(lake / "shared"), df.schema, ["day"])
    append(table, df)
    return table


def test_catalog_drops_preserve_files_and_non_empty_databases(
    spark, source, database, lake
):
    files_before = snapshot_files(lake)
    assert not catalog.drop_database(spark, database)
    for _ in range(2):
        catalog.drop_table(spark, source)
        assert catalog.drop_database(spark, database)
    assert not spark.catalog.databaseExists(database)
    assert snapshot_files(lake) == files_before


def test_create_table_rejects_existing_name_at_different_location(spark, source, lake):
    catalog.create_table(
        spark, source, spark.table(source).schema, str(lake / "source")
    )
    with pytest.raises(ValueError, match="exists at"):
        catalog.create_table(
            spark, source, spark.table(source).schema, str(lake / "elsewhere")
        )


def test_delete_trial_only_affects_clone_and_sandbox_cleans_up(spark, source, database):
    with closing(Sandbox(spark, name=f"{database}_user")) as sandbox:
        trial = run_asset_delete_trial(sandbox, source)
        matching_rows = [row for row in ROWS if row[0] == trial.asset]
        assert trial.removed_rows == len(matching_rows) > 0
        assert trial.left_in_clone.isEmpty()
        assert_same_rows(trial.left_in_source, matching_rows)
        assert trial.files_before.filter("owner = 'own'").isEmpty()
        assert spark.table(f"{sandbox.database}_events").count() == len(ROWS) - len(
            matching_rows
        )
    assert not spark.catalog.databaseExists(sandbox.database)
    assert not filesystem.exists(spark, sandbox.folder)
    assert_same_rows(catalog.read_table(spark, source), ROWS)


def test_sandbox_name_defaults_to_current_user(spark):
    with closing(Sandbox(spark)) as sandbox:
        assert sandbox.folder.endswith(f"/{current_user_database(spark)}")
        assert spark.catalog.databaseExists(current_user_database(spark))


def test_sandbox_with_explicit_root_retains_clone(spark, source, lake, database):
    with closing(Sandbox(spark, str(lake / "users"), database)) as sandbox:
        run_asset_delete_trial(sandbox, source, "1")
    with closing(Sandbox(spark, name=database)) as temp_sandbox, pytest.raises(
        ValueError, match="would drop it"
    ):
        run_asset_delete_trial(temp_sandbox, source, "2")
    assert_same_rows(
        Sandbox(spark, str(lake / "users"), database).clone(source, "events").read(),
        ROWS[1:],
    )
    assert_same_rows(spark.table(f"{database}_events"), ROWS[1:])
