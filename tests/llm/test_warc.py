"""The pages and corrupt archives in this module are synthetic test data."""

import base64
import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime

import pytest

from cardsieve.llm import warc
from cardsieve.llm.queries import archive_pages
from cardsieve.llm.queries_sql import ARCHIVE_PAGES_SQL
from cardsieve.llm.warc_streams import Chunk, read_chunks, write_chunks
from cardsieve.runtime.session import create_local_df
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_records, run_sql, write_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(payload, fields=""):
    fields = f"warc-type: resource\r\nWARC-Record-ID: <urn:a>\r\n{fields}"
    header = f"WARC/1.0\r\n{fields}Content-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def test_sample_pages_match_reference_sql(spark, data_dir):
    assert_same_rows(
        collect_records(archive_pages(spark, data_dir)),
        run_sql(ARCHIVE_PAGES_SQL, data_dir),
    )


def test_handles_duplicates_and_edge_case_payloads_and_urls(
    spark, tmp_path, as_if_large
):
    payloads = [
        None,
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "\r\n\r\nWARC/1.1\r\n\r\n\0",
    ]
    payloads += [random_text(500_000, 1)] * 2 + [random_text(300, 2)] * 60
    urls = [None, "", "http://a.example/x y\r\nContent-Length: 0"]
    rows = [
        {"page_id": i - 3, "url": urls[i % 3], "html": html}
        for i, html in enumerate(payloads)
    ]
    write_rows(
        tmp_path / "pages.parquet",
        PAGES_SCHEMA,
        [*rows, rows[5], rows[6], {"html": payloads[-1]}],
    )
    actual = collect_records(archive_pages(spark, str(tmp_path)))
    assert_same_rows(actual, run_sql(ARCHIVE_PAGES_SQL, tmp_path))
    assert sum(row["record_type"] == "revisit" for row in actual) == 62


def test_chunks_round_trip_with_cumulative_digests(spark, tmp_path):
    pages_df = create_local_df(
        spark,
        [(1, "http://a.example/", "0123456789"), (2, None, "abcd"), (3, None, None)],
        PAGES_SCHEMA,
    )
    records_df = warc.build_page_records(
        with_conflicting_columns(pages_df).coalesce(1), datetime(2026, 1, 2, tzinfo=UTC)
    )
    manifest_df = warc.write_archives(
        warc.chunk_records(records_df, 3), str(tmp_path / "first"), file_bytes=1
    )
    assert [row.n_records for row in manifest_df.collect()] == [1, 1, 1]
    (tmp_path / "first/archives/lost-attempt.warc.gz").write_bytes(b"half written")

    second_manifest_df = warc.write_archives(
        warc.read_archives(manifest_df, 5).coalesce(1), str(tmp_path / "second é")
    )
    chunks_df = warc.read_archives(second_manifest_df, 4).selectExpr(
        "headers['page-id']", "chunk_no", "is_last", "n_bytes", "sha1"
    )
    expected = [
        ("1", 0, False, b"0123"),
        ("1", 1, False, b"01234567"),
        ("1", 2, True, b"0123456789"),
    ]
    expected += [("2", 0, True, b"abcd"), ("3", 0, True, b"")]
    expected = [
        (*fields, len(prefix), hashlib.sha1(prefix).hexdigest())
        for *fields, prefix in expected
    ]
    assert sorted(chunks_df.collect()) == expected

    (content,) = (
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("second é/archives/*")
    )
    assert content.count(b"WARC/1.1\r\nWARC-Record-ID: <urn:uuid:") == 3
    assert (
        b"WARC-Date: 2026-01-02T00:00:00Z\r\nWARC-Target-URI: http://a.example/\r\n"
        in content
    )
    assert b"Content-Length: 10\r\n\r\n0123456789\r\n\r\n" in content


def test_streams_large_record_with_bounded_memory(tmp_path):
    n_chunks, data = 1024, bytes(1 << 16)
    headers = {"warc-type": "resource", "content-length": str(n_chunks * len(data))}
    tracemalloc.start()
    chunks = (
        Chunk("<urn:big>", chunk_no, chunk_no == n_chunks - 1, headers, None, data)
        for chunk_no in range(n_chunks)
    )
    ((path, _, _),) = write_chunks(chunks, str(tmp_path), 1 << 30)
    n_bytes = max(chunk.n_bytes for chunk in read_chunks(path, len(data)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 64 << 20 and peak_bytes < 2 << 20


def test_reads_uncompressed_third_party_archive(tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    fields = f"WARC-Payload-Digest: sha1:{digest}\r\nNote: a\r\n b\r\nNote: c\r\n"
    (tmp_path / "a.warc").write_bytes(record(b"hello", fields) * 2)
    chunks = read_chunks(str(tmp_path / "a.warc"), 9)
    assert [(chunk.data, chunk.headers["note"]) for chunk in chunks] == [
        (b"hello", "a b, c")
    ] * 2


@pytest.mark.parametrize(
    "content",
    [
        record(b"hello")[:-6],
        record(b"hello", "WARC-Payload-Digest: sha1:00\r\n"),
        b"junk\r\n\r\n",
        b"WARC/1.1\r\n",
    ],
)
def test_reader_rejects_corrupt_archive(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(ValueError, match="a.warc is damaged"):
        list(read_chunks(str(tmp_path / "a.warc"), 9))


def test_writer_rejects_record_with_missing_chunk(tmp_path):
    chunks = [
        Chunk("<urn:a>", chunk_no, chunk_no == 2, {"content-length": "3"}, None, b"x")
        for chunk_no in (0, 2)
    ]
    with pytest.raises(ValueError, match="not complete"):
        list(write_chunks(chunks, str(tmp_path), 100))


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_rows(tmp_path / "pages.parquet", PAGES_SCHEMA, [])
    assert archive_pages(spark, str(tmp_path)).isEmpty()
