"""Snapshot tables defined by versioned manifests of Parquet files.

Unlike a Parquet directory, a manifest can change atomically and reference files in other directories. Every
change is a regular Spark write to a new subdirectory of ``data``, followed by a new numbered manifest in ``lists``.
Readers see the previous snapshot until that manifest is published, so a failed job leaves the table unchanged.
Files are never modified or deleted. A table supports one writer at a time.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any, Self
from urllib.parse import unquote
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, when
from pyspark.sql.types import StructType

from eventlake.storage import filesystem

# Column added by `SnapshotTable.scan` that holds each row's source file path.
FILE_COLUMN = "_file"

# Up to this many files, reading the footers sequentially is faster than launching a Spark job.
_FILE_COUNT_THRESHOLD = 8

# Metadata committed together with the data files, such as the ID of the micro-batch that wrote them.
CommitMetadata = Mapping[str, Any]

# Per-session mapping of temp view names to snapshot table locations.
_names_by_session: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


@dataclass(frozen=True)
class DataFile:
    """Manifest entry for a Parquet file. ``partition`` values come from the directories between ``root`` and the file."""

    path: str
    root: str
    size_bytes: int
    row_count: int
    partition: tuple[str | None, ...]

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Self:
        """Deserialize a manifest entry from its parsed JSON record."""
        return cls(**{**record, "partition": tuple(record["partition"])})


class SnapshotTable:
    """A table at one version, by default the latest when opened. Only commits through this instance advance it."""

    def __init__(
        self, spark: SparkSession, location: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self.data_root = f"{self.location}/data"
        self.version = (
            _get_latest_version(spark, self.location) if version is None else version
        )
        if self.version is None:
            raise FileNotFoundError(f"There is no table at {self.location}")
        header, *entries = map(
            json.loads, filesystem.read_text(spark, self.list_path).splitlines()
        )
        self.schema = StructType.fromJson(header["schema"])
        self.partition_by: list[str] = header["partition_by"]
        self.marks: CommitMetadata = header["marks"]
        self.files = [DataFile.from_record(entry) for entry in entries]

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        """Return whether a table exists at ``location``."""
        return _get_latest_version(spark, location) is not None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        files: Sequence[DataFile] = (),
    ) -> Self:
        """Open the table at ``location``, creating it from ``files`` if it does not exist."""
        if not cls.exists(spark, location):
            _write_manifest(
                spark,
                _manifest_path(location, 0),
                schema.toNullable(),
                partition_by,
                {},
                files,
            )
        return cls(spark, location)

    @property
    def row_count(self) -> int:
        """The row count, computed from the manifest without scanning data."""
        return sum(file.row_count for file in self.files)

    @property
    def list_path(self) -> str:
        """Path of the JSON Lines manifest: a header with the schema and commit metadata, then one line per file."""
        return _manifest_path(self.location, self.version)

    def name_as(self, view_name: str) -> Self:
        """Register the table as a temp view in this session. Every later commit in this process refreshes the view."""
        self.read().createOrReplaceTempView(view_name)
        _names_by_session.setdefault(self.spark, {})[view_name] = self.location
        return self

    def read(self, files: Iterable[DataFile] | None = None) -> DataFrame:
        """Read the whole table, or only the given files. A missing file is an error."""
        return self.scan(files).drop(FILE_COLUMN)

    def scan(self, files: Iterable[DataFile] | None = None) -> DataFrame:
        """Like `read`, but include each row's source file path in `FILE_COLUMN`."""
        paths_by_root = defaultdict(list)
        for file in self.files if files is None else files:
            paths_by_root[file.root].append(escape_glob(unquote(file.path)))
        if not paths_by_root:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return (
                self.spark.range(0)
                .select(*null_columns, lit("").alias(FILE_COLUMN))
                .limit(0)
            )
        return reduce(
            DataFrame.unionByName,
            (self._scan_root(root, paths_by_root[root]) for root in paths_by_root),
        )

    def inventory(self) -> DataFrame:
        """Return one row per file. ``owner`` is 'own' for files in this table's directory and 'borrowed' otherwise."""
        entry_schema = "path string, root string, size_bytes bigint, row_count bigint, partition array<string>"
        owner = when(col("root") == self.data_root, "own").otherwise("borrowed")
        partition_columns = (
            col("partition")[index].cast(self.schema[name].dataType).alias(name)
            for index, name in enumerate(self.partition_by)
        )
        manifest_df = (
            self.spark.read.schema(entry_schema)
            .json(escape_glob(self.list_path))
            .dropna(subset="path")
        )
        return manifest_df.select(
            "path", "size_bytes", "row_count", owner.alias("owner"), *partition_columns
        )

    def files_in_partitions(self, df: DataFrame) -> list[DataFile]:
        """Return the files in the partitions present in ``df``, or all files if the table is unpartitioned."""
        if not self.partition_by or not self.files:
            return self.files
        partitions = {
            tuple(row[0])
            for row in df.select(_partition_values(self.partition_by))
            .distinct()
            .collect()
        }
        return [file for file in self.files if file.partition in partitions]

    def files_holding(self, scan_df: DataFrame) -> list[DataFile]:
        """Return the source files of the rows in ``scan_df``, which must derive from `scan`."""
        paths = {
            row[FILE_COLUMN] for row in scan_df.select(FILE_COLUMN).distinct().collect()
        }
        return [file for file in self.files if file.path in paths]

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to write fewer files. Large partitions are still split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def write(self, df: DataFrame) -> list[DataFile]:
        """Write ``df`` to new files in the table's directory. Readers do not see them until they are committed."""
        output_dir = f"{self.data_root}/write_id=w{uuid4().hex}"
        df.select(*self.schema.names).to(self.schema).write.partitionBy(
            *self.partition_by
        ).parquet(output_dir)
        if not self.partition_by:
            file_names = [
                name
                for name in filesystem.list_names(self.spark, output_dir)
                if not name.startswith((".", "_"))
            ]
            if len(file_names) <= _FILE_COUNT_THRESHOLD:
                file_stats = (
                    filesystem.read_parquet_metadata(self.spark, f"{output_dir}/{name}")
                    for name in file_names
                )
                return [
                    DataFile(path, self.data_root, size, row_count, ())
                    for path, size, row_count in file_stats
                    if row_count
                ]
        written_df = self.spark.read.schema(self.schema).parquet(
            escape_glob(output_dir)
        )
        return describe_files(written_df, self.data_root, self.partition_by)

    def commit(
        self,
        add: Sequence[DataFile] = (),
        remove: Sequence[DataFile] = (),
        marks: CommitMetadata | None = None,
    ) -> None:
        """Publish the next manifest version. Raise `FileExistsError` if another writer has already published it."""
        removed_files = set(remove)
        files = [*(file for file in self.files if file not in removed_files), *add]
        marks = {**self.marks, **(marks or {})}
        path = _manifest_path(self.location, self.version + 1)
        _write_manifest(self.spark, path, self.schema, self.partition_by, marks, files)
        self.version, self.files, self.marks = self.version + 1, files, marks
        for session, views in list(_names_by_session.items()):
            for view_name, location in list(views.items()):
                if location == self.location and session.catalog.tableExists(view_name):
                    SnapshotTable(session, location).name_as(view_name)

    def _scan_root(self, root: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(
            basePath=root, ignoreMissingFiles=False
        )
        return reader.parquet(*paths).select(
            *self.schema.names, col("_metadata.file_path").alias(FILE_COLUMN)
        )


def describe_files(
    scan_df: DataFrame, root: str, partition_by: Sequence[str]
) -> list[DataFile]:
    """Return manifest entries for the non-empty files in a Parquet scan. Tasks read only the file footers."""
    path = col("_metadata.file_path").alias(FILE_COLUMN)
    size = col("_metadata.file_size").alias("_size")
    files_df = scan_df.groupBy(path, size, *partition_by).agg(count("*").alias("_rows"))
    file_stats = sorted(
        files_df.select(
            FILE_COLUMN, "_size", "_rows", _partition_values(partition_by)
        ).collect()
    )
    return [
        DataFile(path, root, size, row_count, tuple(partition))
        for path, size, row_count, partition in file_stats
    ]


def _partition_values(partition_by: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in partition_by)).cast(
        "array<string>"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _manifest_path(location: str, version: int) -> str:
    return f"{location}/lists/{version:010}.json"


def _get_latest_version(spark: SparkSession, location: str) -> int | None:
    matches = (
        re.fullmatch(r"([0-9]+)\.json", name)
        for name in filesystem.list_names(spark, f"{location}/lists")
    )
    return max((int(match[1]) for match in matches if match), default=None)


def _write_manifest(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    marks: CommitMetadata,
    files: Sequence[DataFile],
) -> None:
    header = {
        "schema": schema.jsonValue(),
        "partition_by": list(partition_by),
        "marks": marks,
    }
    filesystem.write_text_atomic(
        spark, path, "\n".join(map(json.dumps, [header, *map(asdict, files)]))
    )
