"""Test that WARC archives round-trip exactly, regardless of split boundaries. All pages are synthetic."""

import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest

from eventlake.llm import jobs, jobs_sql
from eventlake.llm.warc.reader import read_warc, resolve_revisits
from eventlake.llm.warc.writer import write_warc
from tests.comparing import assert_matches_sql, assert_same_rows, max_rows_per_task
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def build_warc_record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (
            len(block),
            block,
        )
    )


def test_archived_pages_job_matches_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        build_warc_record(b"inner").decode() * 3,
    ]
    pages = [
        (100 - n, None if n % 3 else "http://a.example/ä b\r\nX: y", text)
        for n, text in enumerate(texts)
    ]
    with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_matches_sql(
        jobs.archived_pages(spark, str(tmp_path)),
        str(tmp_path),
        jobs_sql.ARCHIVED_PAGES,
    )


@pytest.mark.parametrize("compress", [False, True])
def test_response_and_revisit_payloads_round_trip(
    spark, tmp_path, as_if_large, compress
):
    long_html = "<p>ü\r\n\r\n</p>" * 50
    nested_warc = build_warc_record(b"inner").decode() * 20
    pages = [
        (1, long_html),
        (1, long_html),
        (2, long_html),
        (None, long_html),
        (3, "ab"),
        (4, "ab"),
        (5, None),
        (6, nested_warc),
    ]
    pages_df = spark.createDataFrame(
        [(key, "http://a.example/", html) for key, html in pages], PAGE_SCHEMA
    ).coalesce(1)
    archive_dir = str(tmp_path / "my archives")
    assert write_warc(
        pages_df, archive_dir, min_revisit_bytes=3, compress=compress
    ) == len(pages)
    resolved_df = resolve_revisits(read_warc(spark, archive_dir, range_bytes=1500))
    revisits = [
        ("2", "revisit", "1", long_html.encode()),
        (None, "revisit", "1", long_html.encode()),
    ]
    responses = [
        (str(key), "response", None, (html or "").encode())
        for key, html in pages
        if key not in (2, None)
    ]
    assert_same_rows(
        resolved_df.select("key", "record_type", "revisited_key", "payload"),
        revisits + responses,
    )


def test_resolve_revisits_avoids_skew_from_null_and_hot_keys(spark, as_if_large):
    records_df = spark.range(0, 3_000, 1, 6).selectExpr(
        "string(id) AS key",
        "string(id) AS record_id",
        "IF(id % 3 = 2, 'revisit', 'response') AS record_type",
        "CASE WHEN id = 2 THEN 'elsewhere' WHEN id % 3 = 2 THEN '1' END AS refers_to",
        "IF(id % 3 = 2, 0, id + 10) AS payload_bytes",
    )
    resolved_df = resolve_revisits(records_df)
    expected = [
        (str(n), "1", 11) if n % 3 == 2 else (str(n), None, n + 10)
        for n in range(3_000)
        if n != 2
    ]
    assert_same_rows(
        resolved_df.select("key", "revisited_key", "payload_bytes"),
        [*expected, ("2", None, None)],
    )
    assert max_rows_per_task(resolved_df) < 900


@pytest.mark.parametrize(
    "wrap", [bytes, lambda record: gzip.compress(record, 0)], ids=["plain", "gzip"]
)
def test_archives_nested_in_payloads_are_not_parsed_as_records(spark, tmp_path, wrap):
    rng = random.Random(0)
    nested_warc = b"".join(wrap(build_warc_record(rng.randbytes(n))) for n in range(25))
    # This nested record ends at the same offset as its enclosing record, so a real record directly follows it.
    end_aligned_record = build_warc_record(b"tail")[:-4]
    blocks = [
        rng.choice(
            [
                nested_warc,
                end_aligned_record,
                b"",
                b"WARC/1.0\r\n" * 9,
                rng.randbytes(90),
            ]
        )
        for _ in range(30)
    ]
    serialized_records = [wrap(build_warc_record(block)) for block in blocks]
    (tmp_path / "nested.warc").write_bytes(b"".join(serialized_records))
    expected = [
        (sum(map(len, serialized_records[:n])), block, "two lines")
        for n, block in enumerate(blocks)
    ]
    records_df = read_warc(spark, str(tmp_path), range_bytes=601)
    assert_same_rows(records_df.select("offset", "payload", "fields.note"), expected)


def test_truncated_record_raises_unless_damage_is_allowed(spark, tmp_path):
    valid_record = build_warc_record(b"whole")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + build_warc_record(valid_record * 2)[:-9]
    )
    with pytest.raises(
        ValueError, match=f"no whole record at byte {len(valid_record)}"
    ):
        read_warc(spark, str(tmp_path))
    assert_same_rows(
        read_warc(spark, str(tmp_path), allow_damage=True).select("payload"),
        [(b"whole",)],
    )


def test_writer_produces_standard_warc_and_refuses_to_overwrite(spark, tmp_path):
    page_df = spark.createDataFrame([(1, "http://a.example/", "héllo")], PAGE_SCHEMA)
    write_warc(page_df, str(tmp_path), date=datetime(2024, 5, 6, tzinfo=UTC))
    [file] = tmp_path.iterdir()
    header, _, body = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-05-06T00:00:00Z")
    assert body[: int(fields["Content-Length"])].endswith("\r\n\r\nhéllo".encode())
    digest = hashlib.sha256(file.read_bytes()).digest()
    with pytest.raises(FileExistsError):
        write_warc(page_df, str(tmp_path))
    assert hashlib.sha256(file.read_bytes()).digest() == digest


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path)) == 0
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []
