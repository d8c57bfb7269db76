"""Export readings to a landing zone as hourly CSV files."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    dayofmonth,
    length,
    lit,
    lpad,
    pmod,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from eventlake.functions.clock import (
    SECONDS_PER_HOUR,
    hour_of_day,
    is_valid_epoch,
    period_start,
    epoch_to_utc_date,
)
from eventlake.functions.csv_text import to_csv_line
from eventlake.functions.numbers import floor_div
from eventlake.schemas import FOLDER_COLUMNS, LANDING_HEADER, READING_SCHEMA
from eventlake.session import get_shuffle_partitions
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.sources.landing import read_landing
from eventlake.storage import filesystem, task_files

ROWS_PER_TASK = 2_000_000


def export_hourly_files(
    readings: DataFrame, root: str, rows_per_file: int | None = None
) -> int:
    """Write each UTC hour of ``ts`` to ``events-YYYYMMDD_HH0000.csv`` in its date partition. Return the hour count.

    Rows without a valid timestamp are skipped, as are hours whose file already exists, so the export is idempotent.
    Each file is written by one task. With ``rows_per_file``, larger hours are split across tasks into extra files
    suffixed ``-p1``, ``-p2`` and so on. These are written first, so an hour is complete once its base file exists.
    """
    if rows_per_file is not None and rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    spark = readings.sparkSession
    filesystem.make_folder(spark, root)
    root = filesystem.qualify_path(spark, root)
    valid_readings = readings.filter(is_valid_epoch(col("ts"))).select(
        *READING_SCHEMA.names, floor_div(col("ts"), SECONDS_PER_HOUR).alias("hour")
    )
    row_counts = (
        valid_readings.groupBy("hour")
        .agg(count("*").alias("rows"))
        .withColumn("path", _path(lit(0)))
    )
    pending_hours = SkewAwareLookup(
        row_counts.mapInArrow(
            partial(_filter_unexported_hours, root), row_counts.schema
        ).drop("path"),
        ["hour"],
        weight="rows",
    )

    num_parts = ceil(col("rows") / rows_per_file) if rows_per_file else lit(1)
    total_rows, max_parts = pending_hours.rows.agg(
        zeroifnull(F.sum("rows")), zeroifnull(F.max(num_parts))
    ).first()
    num_tasks = max(get_shuffle_partitions(spark), total_rows // ROWS_PER_TASK)
    bucketed = (
        pending_hours.join(valid_readings)
        .withColumn("part", pmod(xxhash64(*READING_SCHEMA.names), num_parts))
        .drop("rows")
    )

    def write_parts(df: DataFrame) -> None:
        partitioned = df.repartition(num_tasks, "hour", "part").sortWithinPartitions(
            "hour", "part"
        )
        lines = partitioned.select(
            _path(col("part")).alias("path"), to_csv_line(READING_SCHEMA).alias("line")
        )
        lines.mapInArrow(partial(_write_files, root), lines.schema).write.format(
            "noop"
        ).mode("append").save()

    if max_parts > 1:
        write_parts(bucketed.filter(col("part") > 0))
    write_parts(bucketed.filter(col("part") == 0))
    return pending_hours.count


def summarise_export(spark: SparkSession, root: str) -> DataFrame:
    """Return one row of control totals per exported hour, for downstream reconciliation."""
    folder = substring_index("file_path", "/", len(FOLDER_COLUMNS)).alias("folder")
    return (
        read_landing(spark, root, quoted_line_breaks=True)
        .groupBy(folder, period_start(col("ts"), SECONDS_PER_HOUR).alias("file_hour"))
        .agg(
            count("*").alias("row_count"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
            count("sensor_value").alias("value_count"),
            coalesce(F.sum(length("description")), lit(0)).alias("description_chars"),
        )
    )


def _path(part: Column) -> Column:
    hour_start = col("hour") * SECONDS_PER_HOUR
    date = epoch_to_utc_date(hour_start)
    date_fields = (
        (F.year(date), 4),
        (F.month(date), 2),
        (dayofmonth(date), 2),
        (hour_of_day(hour_start), 2),
    )
    year, month, day, hour = (
        lpad(value.cast("string"), width, "0") for value, width in date_fields
    )
    suffix = when(part > 0, concat(lit("-p"), part)).otherwise("")
    segments = (
        "year=",
        year,
        "/month=",
        month,
        "/day=",
        day,
        "/events-",
        year,
        month,
        day,
        "_",
        hour,
        "0000",
        suffix,
    )
    return concat(*map(lit, segments), lit(".csv"))


def _filter_unexported_hours(
    root: str, hours: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root_dir = task_files.locate(root)
    for batch in hours:
        yield batch.filter(
            [
                not task_files.file_exists(fs, f"{root_dir}/{path}")
                for path in batch["path"].to_pylist()
            ]
        )


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root_dir = task_files.locate(root)
    for path, chunks in groupby(
        _group_lines_by_file(batches), key=lambda chunk: chunk[0]
    ):
        with task_files.new_file(fs, f"{root_dir}/{path}") as stream:
            stream.write(f"{','.join(LANDING_HEADER)}\n".encode())
            for _, lines in chunks:
                stream.write("\n".join([*lines.to_pylist(), ""]).encode())
    return iter(())


def _group_lines_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield ``(path, lines)`` for each run of consecutive lines with the same output path in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        run_ends = runs.run_ends.to_pylist()
        for path, start, stop in zip(
            runs.values.to_pylist(), [0, *run_ends[:-1]], run_ends, strict=True
        ):
            yield path, batch["line"][start:stop]
