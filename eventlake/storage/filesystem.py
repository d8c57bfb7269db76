"""Metadata operations on the Hadoop file system that Spark resolves for a path. Not used for table data."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, **locations: str) -> None:
    """Raise ``ValueError`` if any named location equals or is nested under another."""
    qualified_paths = {
        name: qualify_path(spark, path).rstrip("/") + "/"
        for name, path in locations.items()
    }
    for name, directory in qualified_paths.items():
        for other_name, other_dir in qualified_paths.items():
            if name != other_name and directory.startswith(other_dir):
                raise ValueError(
                    f"The {name} location {directory} overlaps the {other_name} location {other_dir}"
                )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """List the partition directories ``depth`` levels below ``path``, such as ``year=2023/month=10``."""
    partition_dirs = [""]
    for _ in range(depth):
        entries = (
            (parent, name)
            for parent in partition_dirs
            for name in list_names(spark, f"{path}/{parent}")
        )
        partition_dirs = [
            f"{parent}/{name}".lstrip("/") for parent, name in entries if "=" in name
        ]
    return partition_dirs


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_parquet_metadata(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return a Parquet file's URI (as reported by Spark scans), size in bytes and footer row count."""
    fs, hadoop_path = resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    row_groups = reader.readFooter(spark._jsc.hadoopConfiguration(), status).getBlocks()
    row_count = sum(row_groups.get(i).getRowCount() for i in range(row_groups.size()))
    return fs.makeQualified(hadoop_path).toUri().toString(), status.getLen(), row_count


def rename_if_absent(spark: SparkSession, source: str, destination: str) -> bool:
    """Rename a file without overwriting. Return ``False`` if the destination already exists."""
    fs, hadoop_path = resolve_path(spark, destination)
    if fs.exists(hadoop_path):
        return False
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(resolve_path(spark, source)[1], hadoop_path):
        raise OSError(f"Could not move {source} to {destination}")
    return True


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a UTF-8 file. Raise ``FileExistsError`` if the path already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    fs, temp_hadoop_path = resolve_path(spark, temp_path)
    stream = fs.create(temp_hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not rename_if_absent(spark, temp_path, path):
        raise FileExistsError(path)
