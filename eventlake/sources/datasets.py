"""Readers for the named Parquet datasets in a data directory. Each may be a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.schemas import DATASET_SCHEMAS
from eventlake.storage import filesystem

# Limit each micro-batch to about this much input per core when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# By default, a file stream silently skips files last modified more than a week before its newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_text_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text dataset with at least one partition per core, since parsing is slow even for small tables."""
    df = read_dataset(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, df.columns[0])
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream, in micro-batches of bounded size."""
    path = f"{data_dir}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # A file stream requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(DATASET_SCHEMAS[name])
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        .parquet(path)
    )
