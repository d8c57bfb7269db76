"""Write web pages to WARC archives with payload deduplication."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    when,
    zeroifnull,
)

from eventlake.llm.batches import text_batch_slices
from eventlake.llm.warc import records
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage import filesystem, task_files

# RFC 3986 reserved characters plus the percent sign. These are not percent-encoded in a target URI.
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BYTES_PER_BATCH = 2**21


def write_warc(
    pages_df: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> int:
    """Write one record per row to a new or empty directory, one file per partition, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest key becomes a ``response``
    and its duplicates become ``revisit`` records that reference it. Duplicate detection groups only the digests.

    A null payload is written as empty and a null URL as ``about:blank``. Duplicates that tie for the smallest key are
    all written as responses with the same record ID. A null key is omitted from its record and ranks last.
    """
    spark = pages_df.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    hashed_df = pages_df.select(
        col(key).alias("key"),
        col(url).alias("url"),
        coalesce(col(payload).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("sha256", sha2("payload", 256))
    duplicates_df = (
        hashed_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min("key").alias("first_key"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    original_key = when(~col("first_key").eqNullSafe(col("key")), col("first_key"))
    output_df = (
        SkewAwareLookup(duplicates_df, ["sha256"], weight="copies")
        .join(hashed_df, "left")
        .select(
            col("key").cast("string"),
            "url",
            "payload",
            "sha256",
            original_key.cast("string").alias("revisited"),
        )
    )
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, filesystem.qualify_path(spark, folder), warc_date, compress
    )
    return (
        output_df.mapInArrow(write_partition, "records long")
        .agg(zeroifnull(F.sum("records")))
        .first()[0]
    )


def _write_file(
    folder: str, stamp: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a file named after its partition ID, so task retries are idempotent."""
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_batch_slices(batch["payload"], _BYTES_PER_BATCH)
    )
    pages = chain.from_iterable(sub_batch.to_pylist() for sub_batch in sub_batches)
    if (first_page := next(pages, None)) is None:
        return
    fs, fs_path = task_files.locate(folder)
    filename = (
        f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
    )
    record_count = 0
    with task_files.new_file(fs, f"{fs_path}/{filename}") as sink:
        for page in chain([first_page], pages):
            sink.write(_encode_record(page, stamp, compress))
            record_count += 1
    yield pa.record_batch({"records": [record_count]})


def _encode_record(page: dict, stamp: str, compress: bool) -> bytes:
    is_revisit = page["revisited"] is not None
    block = _HTTP_HEADER.format(len(page["payload"])).encode() + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["key"], page["sha256"]),
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Block-Digest": f"sha1:{records.sha1_base32(block)}",
        "WARC-Payload-Digest": f"sha1:{records.sha1_base32(page['payload'])}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["revisited"], page["sha256"]) if is_revisit else None
        ),
        records.KEY_FIELD: None if page["key"] is None else quote(page["key"]),
        "Content-Type": "application/http; msgtype=response",
    }
    return records.encode(fields, block, compress)


def _record_id(key: str | None, sha256: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{sha256} {key!r}').urn}>"
