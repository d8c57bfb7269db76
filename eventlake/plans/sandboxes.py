"""Jobs that save ``sensor_readings`` as a shared table and operate on clones and samples of it."""

import logging
from collections.abc import Sequence
from contextlib import closing
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    countDistinct,
    count_if,
    isnan,
    lit,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
)

from eventlake.functions.clock import SECONDS_PER_HOUR
from eventlake.functions.numbers import floor_div
from eventlake.operators.comparison import side_by_side, stacked
from eventlake.operators.delete_requests import compute_delete_impact_per_user
from eventlake.operators.users import derive_database_names
from eventlake.plans.common import (
    BUSIEST_ASSET,
    INCREMENTAL_LOAD_CUTOFF,
    create_run_database,
    sensor_readings,
    split_by_arrival,
    save_run_table,
)
from eventlake.schemas import FOLDER_DATE_COLUMNS
from eventlake.skew.sampling import stratified_sample
from eventlake.sources.datasets import read_dataset
from eventlake.storage.scratch import RunFolder, register_cleanup
from eventlake.tables import catalog
from eventlake.tables.changes import append, delete_where, update_where
from eventlake.tables.clones import (
    compare_with_source,
    deep_clone,
    promote,
    shallow_clone,
)
from eventlake.tables.event_upkeep import apply_delete_requests
from eventlake.tables.pinned import SnapshotTable
from eventlake.tables.sandbox import Sandbox, run_asset_delete_trial

_TABLE_FIGURES = """
SELECT count(*) AS row_count, count_if(asset_number = :asset) AS asset_rows,
       count(sensor_value) AS value_count, count(DISTINCT asset_number) AS asset_count
FROM IDENTIFIER(:name)
"""

_log = logging.getLogger(__name__)


def sandbox_clone_delete_verify(
    spark: SparkSession, data_dir: str, asset: str | None = BUSIEST_ASSET
) -> DataFrame:
    """Delete an asset from a clone in the user's sandbox, verify that the source is unchanged, and clean up."""
    source = save_run_table(
        sensor_readings(spark, data_dir), RunFolder(spark, "shared"), "readings"
    )
    with closing(Sandbox(spark)) as sandbox:
        trial = run_asset_delete_trial(
            sandbox, source, asset, name=f"trial_{uuid4().hex}"
        )
        _log.info("%s", trial.summary())
        return trial.rows_per_asset


def sandbox_database_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each user's sandbox database name from their login, and count the users who would share it."""
    return derive_database_names(read_dataset(spark, data_dir, "workspace_users"))


def sandbox_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each user's delete requests and report what they would remove from that user's clone."""
    requests, users = (
        read_dataset(spark, data_dir, name)
        for name in ("sandbox_deletes", "workspace_users")
    )
    return compute_delete_impact_per_user(
        sensor_readings(spark, data_dir), requests, users
    )


def sandbox_stratified_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Save a reproducible sample of the readings (10% by default), stratified by asset, to the user's sandbox."""
    sample = stratified_sample(
        sensor_readings(spark, data_dir), ["asset_number"], one_in, seed
    )
    sandbox = Sandbox(spark)
    register_cleanup(sandbox.close)
    return catalog.read_table(spark, sandbox.save(sample, f"sample_{uuid4().hex}"))


def sandbox_promote_changes(
    spark: SparkSession, data_dir: str, cloned_at: datetime = INCREMENTAL_LOAD_CUTOFF
) -> DataFrame:
    """Clean asset numbers in a clone, append to its source, then promote the changes and return the source.

    The promotion runs twice to exercise idempotency.
    """
    initial_load, incremental_load = split_by_arrival(
        sensor_readings(spark, data_dir), cloned_at
    )
    source = SnapshotTable.create(
        spark, RunFolder(spark, "shared").path, initial_load.schema
    )
    append(source, initial_load)
    clone_folder = RunFolder(spark, "clone")
    asset = col("asset_number")
    clone = shallow_clone(spark, source, clone_folder.path)
    delete_where(clone, asset.isNull())
    update_where(clone, asset != trim(asset), {"asset_number": trim(asset)})
    append(source, incremental_load)
    promote(clone, source, asset.isNotNull())
    promote(clone, source, asset.isNotNull())
    clone_folder.remove()
    return SnapshotTable(spark, source.location).read()


def clone_shallow_snapshot(
    spark: SparkSession, data_dir: str, taken_at: datetime = INCREMENTAL_LOAD_CUTOFF
) -> DataFrame:
    """Create a shallow clone, append to the source, and compare the two by folder date."""
    initial_load, incremental_load = split_by_arrival(
        sensor_readings(spark, data_dir), taken_at
    )
    source, clone = _store_and_clone(initial_load)
    catalog.append_rows(incremental_load, source)
    reopened = shallow_clone(spark, source, clone.location)
    in_clone = col("side") == "clone"
    return (
        stacked("side", source=catalog.read_table(spark, source), clone=reopened.read())
        .groupBy(*FOLDER_DATE_COLUMNS)
        .agg(
            count_if(~in_clone).alias("source_rows"),
            count_if(in_clone).alias("clone_rows"),
            countDistinct(when(in_clone, col("asset_number"))).alias("clone_assets"),
        )
    )


def clone_deep_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify a backup: deep-clone a run-scoped table, drop the source and its files, and read the clone."""
    source_folder = RunFolder(spark, "shared")
    backup_folder = RunFolder(spark, "backup")
    source = save_run_table(sensor_readings(spark, data_dir), source_folder, "readings")
    backup = f"{create_run_database(spark, backup_folder)}.readings"
    deep_clone(spark, source, backup, backup_folder / "readings")
    catalog.drop_table(spark, source)
    source_folder.remove()
    return catalog.read_table(spark, backup)


def clone_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete out-of-range readings from a clone and return it. Readings with a null value are kept.

    The delete runs twice to exercise idempotency.
    """
    _, clone = _store_and_clone(sensor_readings(spark, data_dir))
    value = col("sensor_value")
    out_of_range = (value < 0) | (value >= 1) | isnan(value)
    _log.info("Removed %d readings", delete_where(clone, out_of_range))
    _log.info("Removed %d more the second time", delete_where(clone, out_of_range))
    return SnapshotTable(spark, clone.location).read()


def clone_file_inventory(
    spark: SparkSession, data_dir: str, asset: str = "09300"
) -> DataFrame:
    """Delete a rare asset from an hourly partitioned clone, and count its rows in shared and rewritten files."""
    hourly = sensor_readings(spark, data_dir).withColumn(
        "hour_no", floor_div(unix_seconds("landed_at"), SECONDS_PER_HOUR)
    )
    # Repartition so that each hour is written by a single task, producing one file per hour.
    _, clone = _store_and_clone(hourly.repartition("hour_no"), ["hour_no"])
    inventory_before = clone.inventory()
    delete_where(clone, col("asset_number") == asset)
    inventory_after = clone.inventory()
    is_owned = col("owner") == "own"
    counts = side_by_side(
        ["hour_no"],
        col("row_count"),
        source_rows=inventory_before,
        borrowed_rows=inventory_after.filter(~is_owned),
        owned_rows=inventory_after.filter(is_owned),
    )
    return counts.select(
        timestamp_seconds(col("hour_no") * SECONDS_PER_HOUR).alias("landed_hour"),
        *counts.columns[1:],
    )


def clone_update_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a clone (drop rows with a null asset, set negative values to null) and diff it against the source."""
    source, clone = _store_and_clone(sensor_readings(spark, data_dir))
    delete_where(clone, col("asset_number").isNull())
    update_where(clone, col("sensor_value") < 0, {"sensor_value": lit(None)})
    return compare_with_source(clone, source)


def clone_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the queued delete requests to one shared clone, and report removed and remaining rows per request."""
    _, clone = _store_and_clone(sensor_readings(spark, data_dir))
    return apply_delete_requests(
        clone, read_dataset(spark, data_dir, "sandbox_deletes")
    )


def clone_sql_by_name(
    spark: SparkSession, data_dir: str, asset: str = BUSIEST_ASSET
) -> DataFrame:
    """Modify a clone in stages, querying it and its source in SQL under the same names after each stage."""
    source, clone = _store_and_clone(sensor_readings(spark, data_dir))
    table_names = {"source": source, "clone": f"clone_{uuid4().hex}"}

    def collect_stats(session: SparkSession) -> DataFrame:
        stats = {
            side: session.sql(_TABLE_FIGURES, {"name": name, "asset": asset})
            for side, name in table_names.items()
        }
        return spark.createDataFrame(stacked("side", **stats).toArrow())

    clone.name_as(table_names["clone"])
    register_cleanup(lambda: spark.catalog.dropTempView(table_names["clone"]))
    after_clone = collect_stats(spark)
    delete_where(clone, col("asset_number") == asset)
    after_delete = collect_stats(spark)
    update_where(clone, col("sensor_value") < 0, {"sensor_value": lit(None)})
    after_update = collect_stats(spark)
    reopened = SnapshotTable(spark.newSession(), clone.location).name_as(
        table_names["clone"]
    )
    return stacked(
        "stage",
        cloned=after_clone,
        deleted=after_delete,
        updated=after_update,
        reopened=collect_stats(reopened.spark),
    )


def _store_and_clone(
    readings: DataFrame, partition_by: Sequence[str] = ()
) -> tuple[str, SnapshotTable]:
    spark = readings.sparkSession
    source = save_run_table(
        readings, RunFolder(spark, "shared"), "readings", partition_by
    )
    return source, shallow_clone(spark, source, RunFolder(spark, "clone").path)
