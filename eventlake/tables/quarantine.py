"""Write validation results, separating valid rows from quarantined rows."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from eventlake.session import clone_session

PASSED, QUARANTINE = "passed", "quarantine"

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def write_with_quarantine(
    df: DataFrame, is_valid: Column, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write each row to ``verdict=passed`` or ``verdict=quarantine`` in a new directory, and return both partitions.

    The write uses a single pass and a single commit, so every input row ends up in exactly one of them.
    """
    spark, verdict = df.sparkSession, col("verdict")
    labeled_df = df.withColumn("verdict", when(is_valid, PASSED).otherwise(QUARANTINE))
    _write_unsorted(labeled_df, output_dir)
    written_df = spark.read.schema(labeled_df.schema).parquet(output_dir)
    return written_df.filter(verdict == PASSED).drop("verdict"), written_df.filter(
        verdict == QUARANTINE
    ).drop("verdict")


def quarantine_lines(
    parsed_df: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Apply `write_with_quarantine` to parsed CSV lines. Only rows with a ``reason`` fail and keep their raw text."""
    is_valid = col("reason").isNull()
    valid_df, quarantined_df = write_with_quarantine(
        parsed_df.withColumn("csv_line", when(~is_valid, col("csv_line"))),
        is_valid,
        output_dir,
    )
    return valid_df.drop("csv_line", "field_count", "reason"), quarantined_df


def _write_unsorted(labeled_df: DataFrame, output_dir: str) -> None:
    """Write both partitions with concurrent file writers. By default each task would buffer and sort its rows first.

    Spark exposes this only as a session config, so the data is passed to a cloned session via a global temp view.
    """
    spark = labeled_df.sparkSession
    view_name = f"judged_{uuid4().hex}"
    # A task falls back to sorting as soon as it reaches the writer limit, so set it above the two partitions.
    write_session = clone_session(spark, {_MAX_FILE_WRITERS_KEY: "3"})
    labeled_df.createGlobalTempView(view_name)
    try:
        df = write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        df.write.partitionBy("verdict").parquet(output_dir)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
