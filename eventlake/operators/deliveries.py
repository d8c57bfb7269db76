"""Audits of landed files, given as rows of ``file_path``, ``landed_at`` and ``csv_text``.

A file's *data lines* are the lines loaded by ingestion: all non-blank lines except the first, which is the header.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    countDistinct,
    get,
    inline,
    lag,
    lead,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    sha2,
    size,
    struct,
    timestamp_seconds,
    transform,
    try_to_timestamp,
    unix_seconds,
    when,
    zeroifnull,
)

from eventlake.functions.clock import (
    SECONDS_PER_HOUR,
    is_valid_epoch,
    epoch_to_timestamp,
)
from eventlake.functions.csv_text import (
    fields_to_columns,
    has_content,
    split_fields,
    split_lines,
)
from eventlake.functions.numbers import floor_div, is_finite, parse_integer
from eventlake.operators.comparison import side_by_side
from eventlake.schemas import (
    FOLDER_COLUMNS,
    FOLDER_DATE_COLUMNS,
    LANDING_HEADER,
    READING_SCHEMA,
)
from eventlake.skew.running import (
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)
from eventlake.sources.landing import parse_numbers
from eventlake.storage.scratch import materialize

# events-<UTC hour>.csv, with optional suffixes for the sender (-s00001), the part (-p1) and each resend (-r1).
_FILE_NAME_PATTERN = r"events-([0-9]{8}_[0-9]{6})(?:-(s[0-9]+))?(?:-[pr][0-9]+)*\.csv\z"


def validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per data line with its location, parsed fields and failure ``reason`` (null if valid)."""
    partition_cols = (
        _extract_partition_value(partition_key).alias(column)
        for partition_key, column in FOLDER_COLUMNS.items()
    )
    lines_df = (
        files.select(
            "file_path", *partition_cols, split_lines(col("csv_text")).alias("lines")
        )
        .withColumn("header_no", array_position(transform("lines", has_content), True))
        .select(
            "file_path",
            *FOLDER_DATE_COLUMNS,
            "header_no",
            posexplode_outer("lines").alias("index", "csv_line"),
        )
        .withColumn("line_no", col("index").cast("bigint") + 1)
        .filter((col("line_no") > col("header_no")) & has_content(col("csv_line")))
        .withColumn("fields", split_fields(col("csv_line")))
        .withColumns(fields_to_columns(col("fields"), READING_SCHEMA.names))
    )
    field_count = size("fields").alias("field_count")
    parsed_df = parse_numbers(
        lines_df.select(
            "file_path",
            "line_no",
            "csv_line",
            field_count,
            *READING_SCHEMA.names,
            *FOLDER_DATE_COLUMNS,
        )
    )
    reason = (
        when(col("field_count") != len(READING_SCHEMA), "field_count")
        .when(col("asset_number").isNull(), "no_asset")
        .when(~is_valid_epoch(col("ts")).eqNullSafe(True), "bad_ts")
        .when(~is_finite(col("sensor_value")).eqNullSafe(True), "bad_value")
    )
    return parsed_df.withColumn("reason", reason)


def audit_files(files: DataFrame) -> DataFrame:
    """Audit each file's delay, name, header and trailing newline, and count missing or out-of-hour timestamps.

    A file name without a parseable hour is invalid, and all of that file's timestamps count as outside its hour.
    Each file is audited within its own row, so no shuffle is needed.
    """
    start, timestamps = col("start"), col("times")
    data_lines = F.slice("lines", 2, size("lines"))
    ts_fields = transform(
        data_lines,
        lambda line: get(split_fields(line), READING_SCHEMA.names.index("ts")),
    )

    def is_outside_file_hour(ts: Column) -> Column:
        return ts.isNotNull() & ~ts.between(
            start, start + SECONDS_PER_HOUR - 1
        ).eqNullSafe(True)

    return (
        files.withColumns(
            {"lines": _content_lines(), "start": _extract_file_start_time()}
        )
        .withColumn("times", transform(ts_fields, lambda field: parse_integer(field)))
        .select(
            "file_path",
            timestamp_seconds(start).alias("file_hour"),
            (unix_seconds("landed_at") - start - SECONDS_PER_HOUR).alias(
                "delay_seconds"
            ),
            get("lines", 0).eqNullSafe(",".join(LANDING_HEADER)).alias("header_ok"),
            col("csv_text").endswith("\n").alias("ends_cleanly"),
            _count(timestamps).alias("data_lines"),
            _count(F.filter(timestamps, lambda ts: ts.isNull())).alias("untimed_lines"),
            _count(F.filter(timestamps, is_outside_file_hour)).alias("outside_lines"),
            start.isNotNull().alias("name_ok"),
        )
    )


def missing_hours(files: DataFrame) -> DataFrame:
    """Return each sender's gaps in hourly deliveries, between the first and last hour delivered by any sender.

    Files without a sender in their name are grouped under a null sender. Files without a parseable hour are ignored.
    """
    delivered_df = (
        files.select(
            _extract_sender(),
            floor_div(_extract_file_start_time(), SECONDS_PER_HOUR).alias("hour"),
        )
        .dropna(subset="hour")
        .distinct()
    )
    hour = col("hour")
    sender_window = Window.partitionBy("sender").orderBy("hour")
    first_expected_hour = delivered_df.agg(F.min(hour)).scalar()
    last_expected_hour = delivered_df.agg(F.max(hour)).scalar()
    gap_bounds_df = delivered_df.withColumns(
        {
            "owed_from": coalesce(
                lag(hour).over(sender_window) + 1, first_expected_hour
            ),
            "owed_until": when(
                lead(hour).over(sender_window).isNull(), last_expected_hour
            ),
        }
    )
    preceding_gap = struct(col("owed_from").alias("first"), (hour - 1).alias("last"))
    trailing_gap = struct((hour + 1).alias("first"), col("owed_until").alias("last"))
    first_hour = col("first")
    last_hour = col("last")
    return (
        gap_bounds_df.select("sender", inline(array(preceding_gap, trailing_gap)))
        .filter(first_hour <= last_hour)
        .select(
            "sender",
            timestamp_seconds(first_hour * SECONDS_PER_HOUR).alias("first_hour"),
            timestamp_seconds(last_hour * SECONDS_PER_HOUR).alias("last_hour"),
            (last_hour - first_hour + 1).alias("missing_hours"),
        )
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier files, with the original's path. Shuffles SHA-256 digests, not content."""
    digests_df = files.select(
        "file_path",
        "landed_at",
        sha2("csv_text", 256).alias("digest"),
        (_count(_content_lines()) - 1).alias("data_lines"),
    )
    order_cols = ["landed_at", "file_path"]
    ranked_df = with_running_aggregates(
        materialize(digests_df).filter(col("data_lines") > 0),
        ["digest"],
        order_cols,
        copy_no=sum_before(lit(1)),
        original=min_before(struct(*order_cols)),
    )
    return ranked_df.filter(col("copy_no") > 0).select(
        "file_path",
        col("original.file_path").alias("original_path"),
        col("copy_no").cast("int"),
        "data_lines",
    )


def build_sender_scorecard(
    files: DataFrame, max_delay_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Aggregate the file audit, resent file and missing hour results into one row of totals per sender."""
    audited_df = audit_files(files).select(
        _extract_sender(),
        lit(1).alias("files"),
        (col("delay_seconds") > max_delay_seconds).cast("int").alias("late_files"),
        (~(col("name_ok") & col("header_ok") & col("ends_cleanly")))
        .cast("int")
        .alias("damaged_files"),
        "data_lines",
        (col("untimed_lines") + col("outside_lines")).alias("mistimed_lines"),
    )
    resent_df = resent_files(files).select(
        _extract_sender(), col("data_lines").alias("resent_lines")
    )
    missing_df = missing_hours(files).select("sender", "missing_hours")
    metrics_df = audited_df.unionByName(
        resent_df, allowMissingColumns=True
    ).unionByName(missing_df, allowMissingColumns=True)
    return metrics_df.groupBy("sender").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics_df.columns[1:])
    )


def reconcile_export(
    readings: DataFrame, files: DataFrame, events: DataFrame
) -> DataFrame:
    """Reconcile exported readings by hour against the events ingested from the ``file_path``s in ``files``.

    ``differing_rows`` counts unmatched rows on either side, treating empty strings as null. Hours and the gaps between
    them are derived from file names. Names without a parseable hour are reported in a row with a null ``file_hour``.
    """

    def normalise_for_comparison(df: DataFrame) -> DataFrame:
        string_cols = {
            name: nullif(name, lit("")) for name in ("asset_number", "description")
        }
        return df.withColumns(
            {**string_cols, "hour": floor_div(col("ts"), SECONDS_PER_HOUR)}
        )

    source_count = col("source_rows")
    table_count = col("table_rows")
    hour = col("hour")
    row_counts_df = side_by_side(
        ["hour", *READING_SCHEMA.names],
        source_rows=normalise_for_comparison(
            readings.filter(is_valid_epoch(col("ts")))
        ),
        table_rows=normalise_for_comparison(events.withColumnRenamed("event_ts", "ts")),
    )
    hourly_totals_df = row_counts_df.groupBy(hour).agg(
        F.sum(source_count).alias("source_rows"),
        F.sum(table_count).alias("table_rows"),
        F.sum(F.abs(source_count - table_count)).alias("differing_rows"),
        countDistinct(when(table_count > 0, col("asset_number"))).alias("asset_count"),
    )
    # An hour's original file sorts after its suffixed variants, so max() selects it.
    hourly_files_df = files.groupBy(
        floor_div(_extract_file_start_time(), SECONDS_PER_HOUR).alias("hour")
    ).agg(F.max("file_path").alias("file_path"))
    return (
        with_running_aggregates(
            hourly_files_df, [], ["hour"], previous=max_before(hour)
        )
        .join(hourly_totals_df, "hour", "full")
        .select(
            epoch_to_timestamp(hour * SECONDS_PER_HOUR).alias("file_hour"),
            "file_path",
            *(zeroifnull(name).alias(name) for name in hourly_totals_df.columns[1:]),
            zeroifnull(hour - col("previous") - 1).alias("missing_hours_before"),
        )
    )


def _extract_sender() -> Column:
    return nullif(regexp_extract("file_path", _FILE_NAME_PATTERN, 2), lit("")).alias(
        "sender"
    )


def _content_lines() -> Column:
    return F.filter(split_lines(col("csv_text")), has_content)


def _count(array_col: Column) -> Column:
    return size(array_col).cast("bigint")


def _extract_file_start_time() -> Column:
    timestamp_str = concat(regexp_extract("file_path", _FILE_NAME_PATTERN, 1), lit("Z"))
    return unix_seconds(try_to_timestamp(timestamp_str, lit("yyyyMMdd_HHmmssX")))


def _extract_partition_value(partition_key: str) -> Column:
    return regexp_extract("file_path", rf"\b{partition_key}=([0-9]+)/", 1).try_cast(
        "int"
    )
