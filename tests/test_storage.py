"""Tests for scratch storage location and cleanup."""

from types import SimpleNamespace

import pytest

from eventlake.plans.common import save_run_table
from eventlake.storage import filesystem
from eventlake.storage.scratch import (
    RunFolder,
    materialize_as_parquet,
    get_shared_root,
    tidy_run,
)
from tests.settings import overridden


def test_intermediate_tables_are_written_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with overridden(spark, allow_core_confs), overridden(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        df = materialize_as_parquet(spark.range(3))
    assert df.count() == 3
    assert all(path.startswith(tmp_path.as_uri()) for path in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_tidy_run_cleans_up_only_its_own_resources_on_failure(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("not made by the run")
    existing_folder = RunFolder(spark, "earlier", parent=str(tmp_path))
    with pytest.raises(ZeroDivisionError), tidy_run():
        run_folder = RunFolder(spark, "work", parent=str(tmp_path))
        save_run_table(spark.range(1), run_folder, "rows")
        raise ZeroDivisionError
    assert filesystem.list_names(spark, str(tmp_path)) == [
        existing_folder.name,
        "kept.txt",
    ]
    assert not spark.catalog.databaseExists(run_folder.name)


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "lists" / "0.json")
    filesystem.write_text_atomic(spark, path, "first é")
    with pytest.raises(FileExistsError):
        filesystem.write_text_atomic(spark, path, "second")
    assert filesystem.read_text(spark, path) == "first é"
