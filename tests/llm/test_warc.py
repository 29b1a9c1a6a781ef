"""Tests for WARC round trips, format compliance, and capture assembly regardless of record link direction."""

import base64
import datetime
import gzip
import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from shelfmark.llm import queries, queries_sql
from shelfmark.llm.warc_captures import assemble_captures
from shelfmark.llm.warc_reader import read_records
from shelfmark.llm.warc_writer import write_archives
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples

# Synthetic pages, some of which mimic WARC headers and record delimiters.
EDGE_CASE_PAGES = [
    (1, "https://a.example/x y?q=1#top", "<p>é 🌿</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://b.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0\r\n\r\r\n",
    ),
    (9, "http://c.example", "same"),
    (5, "http://c.example", "same"),
    (5, "http://c.example", "same"),
    (None, "http://d.example", "same"),
    (None, "http://d.example", "long " * 500_000),
]


def make_pages_table(rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "html": pa.string(),
            "payload": pa.int8(),
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_warc_record(
    record_type: str, record_id: str, block: str, *headers: str
) -> bytes:
    """Build a synthetic WARC record in the style of a third-party crawler."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", block, "", ""]).encode()


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_round_trip_query_matches_sql_on_edge_cases(spark, tmp_path, rows):
    pq.write_table(make_pages_table(rows), tmp_path / "pages.parquet")
    expected = run_sql(tmp_path, queries_sql.ARCHIVE_ROUND_TRIP_SQL)
    assert_same_rows(queries.archive_round_trip(spark, str(tmp_path)), expected)


def test_round_trip_query_matches_sql_on_sample_data(spark, sample_folder):
    expected = run_sql(sample_folder, queries_sql.ARCHIVE_ROUND_TRIP_SQL)
    assert_same_rows(queries.archive_round_trip(spark, sample_folder), expected)


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    captured_at = datetime.datetime(2024, 5, 1, tzinfo=datetime.UTC)
    pages = spark.createDataFrame(make_pages_table(EDGE_CASE_PAGES))
    write_archives(pages, f"{tmp_path}/w", captured_at=captured_at, min_revisit_bytes=1)
    captures = assemble_captures(read_records(spark, f"{tmp_path}/w")).collect()
    assert sorted(row.response.payload for row in captures) == sorted(
        (html or "").encode() for *_, html in EDGE_CASE_PAGES
    )
    assert [
        row.response.payload for row in captures if row.record_type == "revisit"
    ] == [b"same"] * 3
    assert "GET /x%20y?q=1 HTTP/1.1\r\nHost: a.example" in [
        row.request.http_headers for row in captures
    ]

    members = []
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "w").glob("*.warc.gz")
    )
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert len(members) == 3 * len(EDGE_CASE_PAGES)
    for header, _, body in (member.partition(b"\r\n\r\n") for member in members):
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-01T00:00:00Z" in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        ) and body.endswith(b"\r\n\r\n")


def test_resolves_record_links_bidirectionally_and_across_files(spark, tmp_path):
    content_type = "Content-Type: application/http;\r\n msgtype=response"
    http_ok = "HTTP/1.1 200 OK\r\n\r\n"
    digest = (
        "WARC-Payload-Digest: sha1:"
        + base64.b32encode(hashlib.sha1(b"two").digest()).decode()
    )
    gzip_records = [
        make_warc_record("warcinfo", "info", "software: none"),
        make_warc_record(
            "response",
            "a",
            http_ok + "one",
            content_type,
            "WARC-Concurrent-To: <ask a>",
        ),
        make_warc_record("request", "ask b", "", "WARC-Concurrent-To: <b>"),
        make_warc_record(
            "metadata", "on b", "via: request", "WARC-Concurrent-To: <ask b>"
        ),
        make_warc_record("request", "lost", "", "WARC-Concurrent-To: <gone>"),
    ]
    uncompressed_records = [
        gzip_records[1],
        make_warc_record("request", "ask a", ""),
        make_warc_record(
            "metadata",
            "on a",
            "n: 1",
            "WARC-Concurrent-To: <a>",
            "WARC-Concurrent-To: <ask a>",
        ),
        make_warc_record("metadata", "too", "n: 2", "WARC-Concurrent-To: <a>"),
        make_warc_record(
            "response", "b", http_ok + "two", content_type, "WARC-Concurrent-To: <gone>"
        ),
        make_warc_record("revisit", "c", http_ok, content_type, digest),
        make_warc_record(
            "revisit", "d", http_ok, content_type, "WARC-Refers-To: <elsewhere>"
        ),
    ]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "second.warc").write_bytes(b"".join(uncompressed_records))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    columns = (
        "request.record_id",
        "metadata.fields",
        "response.payload",
        "original.record_id",
    )
    assert collect_sorted_tuples(captures.select("record_id", *columns)) == [
        ("<a>", "<ask a>", ["n: 1", "n: 2"], b"one", None),
        ("<b>", "<ask b>", ["via: request"], b"two", None),
        ("<c>", None, [], b"two", "<b>"),
        ("<d>", None, [], None, None),
    ]


# Intentionally corrupt archives.
@pytest.mark.parametrize(
    "content", [make_warc_record("resource", "r", "0123456789")[:-9], b"not an archive"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "torn.warc").write_bytes(content)
    with pytest.raises(PythonException, match="torn.warc"):
        read_records(spark, str(tmp_path)).collect()
