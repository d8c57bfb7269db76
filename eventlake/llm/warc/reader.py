"""Read WARC archives of any size in parallel, without an index."""

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from eventlake.llm.warc import records
from eventlake.llm.warc.boundaries import find_verified_segments
from eventlake.session import get_shuffle_partitions
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize, materialize_as_parquet

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "key": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    range_bytes: int = 2**23,
    with_payload: bool = True,
    allow_damage: bool = False,
) -> DataFrame:
    """Read the archives at ``path`` into one row per record, with the columns of `RECORD_SCHEMA`.

    Files are split into ranges of ``range_bytes``. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are
    computed from the bytes read, so revisit records report an empty payload until `resolve_revisits` is applied.
    Empty files and directories produce no rows. A corrupt or truncated file raises an error unless ``allow_damage``
    is set, in which case the records before the corruption are returned.
    """
    if range_bytes < 1:
        raise ValueError(f"A range needs at least one byte, not {range_bytes}")
    files_df = materialize(
        spark.read.format("binaryFile").load(path).select("path", "length")
    )
    segments_df = find_verified_segments(files_df, range_bytes)
    if not allow_damage:
        _validate_files_complete(files_df, segments_df)
    schema = (
        RECORD_SCHEMA
        if with_payload
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    repartitioned_df = segments_df.repartition(
        get_shuffle_partitions(spark), "path", "offset"
    )
    return repartitioned_df.mapInArrow(
        partial(_read_segments, schema), from_arrow_schema(schema)
    )


def resolve_revisits(archive_df: DataFrame) -> DataFrame:
    """Populate each revisit record's payload columns from the original record it references.

    The original's key is added as ``revisited_key``. If the original is not in ``archive_df``, all of these columns
    are null. Non-revisit records bypass the join to avoid skew on the null join key.
    """
    archive_df = materialize_as_parquet(archive_df)
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_cols = [name for name in archive_df.columns if name.startswith("payload")]
    revisits_df = archive_df.where(is_revisit)
    non_revisits_df = archive_df.where(~is_revisit)
    revisit_counts_df = revisits_df.groupBy("refers_to").agg(
        count("*").alias("revisits")
    )
    originals_df = (
        non_revisits_df.select(
            col("record_id").alias("refers_to"),
            struct("key", *payload_cols).alias("original"),
        )
        .join(revisit_counts_df, "refers_to")
        .dropDuplicates(["refers_to"])
    )
    resolved_df = (
        SkewAwareLookup(originals_df, ["refers_to"], weight="revisits")
        .join(revisits_df, "left")
        .withColumns(
            {name: col("original")[name] for name in payload_cols}
            | {"revisited_key": col("original.key")}
        )
        .drop("original", "revisits")
    )
    return non_revisits_df.withColumn(
        "revisited_key", lit(None).cast("string")
    ).unionByName(resolved_df)


def _validate_files_complete(files_df: DataFrame, segments_df: DataFrame) -> None:
    end_offsets_df = segments_df.groupBy("path").agg(F.max("exit").alias("end"))
    coverage_df = files_df.join(end_offsets_df, "path", "left").withColumn(
        "end", zeroifnull("end")
    )
    if corrupt_file := coverage_df.where(col("end") != col("length")).first():
        raise ValueError(
            f"{corrupt_file.path} has no whole record at byte {corrupt_file.end} of {corrupt_file.length}"
        )


def _read_segments(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_pylist():
            rows = _read_segment(segment["path"], segment["offset"], segment["exit"])
            yield pa.RecordBatch.from_pylist(
                [{name: row[name] for name in schema.names} for row in rows], schema
            )


def _read_segment(path: str, start: int, stop: int) -> Iterator[dict]:
    stream, compressed = records.open_archive(path)
    with stream:
        stream.seek(start)
        while (offset := stream.tell()) < stop:
            fields, payload = records.read_next_record(stream, compressed)
            key = fields.get(records.KEY_FIELD.lower())
            yield {
                "path": path,
                "offset": offset,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "refers_to": fields.get("warc-refers-to"),
                "key": key and unquote(key),
                "url": fields.get("warc-target-uri"),
                "fields": fields,
                "payload_bytes": len(payload),
                "payload_digest": records.sha1_base32(payload),
                "payload": payload,
            }
