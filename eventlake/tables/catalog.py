"""Manage databases and external Parquet tables in the session catalog. Dropping a table never deletes its files."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.storage import filesystem


@dataclass(frozen=True)
class TableLayout:
    """A catalog table's location, file format and partition columns."""

    location: str
    file_format: str
    partition_by: tuple[str, ...]


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. Without a location, it is created in the session's warehouse."""
    if location is None:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": name})
    else:
        sql_args = {"name": name, "location": location}
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            sql_args,
        )


def drop_database(spark: SparkSession, name: str) -> bool:
    """Drop a database if it has no tables. Return True if it was dropped or did not exist."""
    if spark.catalog.databaseExists(name):
        if (
            not spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": name})
            .filter("NOT isTemporary")
            .isEmpty()
        ):
            return False
        spark.sql("DROP DATABASE IF EXISTS IDENTIFIER(:name)", {"name": name})
    return True


def create_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Create an external table at ``location``, and its database, if they do not exist."""
    location = filesystem.qualify_path(spark, location)
    database = name.rpartition(".")[0]
    if database:
        create_database(spark, database)
    if not spark.catalog.tableExists(name):
        filesystem.make_folder(spark, location)
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    elif (actual_location := get_table_layout(spark, name).location) != location:
        raise ValueError(f"Table {name} exists at {actual_location}, not at {location}")


def register_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Register existing data as a table. Every new session must do this if the catalog is not persistent."""
    if not filesystem.exists(spark, location):
        raise FileNotFoundError(f"There is no table at {location}")
    create_table(spark, name, schema, location)


def save_table(
    df: DataFrame, name: str, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Save ``df`` as a new table in a new or empty directory, partitioned by ``partition_by``."""
    location = filesystem.qualify_path(df.sparkSession, location)
    if filesystem.list_names(df.sparkSession, location):
        raise FileExistsError(f"{location} is not empty")
    df.write.partitionBy(*partition_by).saveAsTable(
        name, format="parquet", path=location
    )


def set_table_location(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Atomically point a table at ``location``, creating it if needed. Files at the old location are kept."""
    if not spark.catalog.tableExists(name):
        create_table(spark, name, schema, location)
        return
    sql_args = {"name": name, "location": filesystem.qualify_path(spark, location)}
    spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", sql_args)
    spark.catalog.refreshTable(name)


def publish_table(
    df: DataFrame, name: str, root: str, partition_by: str, max_rows_per_file: int = 0
) -> str:
    """Create or replace a plain partitioned Parquet table and return its location.

    Each version is written to the next numbered directory under ``root``, and the table is repointed once the
    write completes, so the swap is atomic for readers. The caller is responsible for cleaning up older versions.
    """
    spark = df.sparkSession
    matches = (
        re.fullmatch(r"edition-([0-9]+)", dir_name)
        for dir_name in filesystem.list_names(spark, root)
    )
    location = f"{root}/edition-{max((int(match[1]) for match in matches if match), default=0) + 1:05}"
    df.write.partitionBy(partition_by).option(
        "maxRecordsPerFile", max_rows_per_file
    ).parquet(location)
    # Spark places the partition column last in the schema on read.
    set_table_location(
        spark,
        name,
        StructType([*df.drop(partition_by).schema, df.schema[partition_by]]),
        location,
    )
    return location


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name."""
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, picking up anything a running stream has committed since the last read."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def get_table_layout(spark: SparkSession, name: str) -> TableLayout:
    """Look up a table's location, file format and partition columns."""
    metadata = json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )
    if "location" not in metadata:
        raise ValueError(f"{name} is a view and has no files of its own")
    return TableLayout(
        location=filesystem.qualify_path(spark, metadata["location"]),
        file_format=metadata.get("provider", "").lower(),
        partition_by=tuple(metadata.get("partition_columns", ())),
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def quoted(name: str) -> str:
    """Quote a possibly qualified identifier for SQL statements that do not accept parameters."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
