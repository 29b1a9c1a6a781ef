"""Write web pages as WARC 1.1 archives with deduplicated payloads."""

import datetime
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    substring,
    translate,
    uuid,
    when,
)

from shelfmark.llm.columns import let, null_to_empty
from shelfmark.llm.texts import apply_in_slices
from shelfmark.operators.grouping import lookup_join
from shelfmark.sources.folders import glob_paths, rename
from shelfmark.sources.scratch import materialise

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 3


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case base32, the usual encoding in web archives."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(sha1(payload), hex_to_base32)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write ``page_id, url, html`` rows as ``.warc.gz`` files in a new ``output_dir``, one gzip member per record.

    Each page produces three records linked by ``WARC-Concurrent-To``: a request, a response with the UTF-8 HTML, and
    metadata with the ``page-id``. Payloads of at least ``min_revisit_bytes`` are deduplicated: only the lowest
    ``page_id`` (nulls last, one row in case of ties) gets a response. The rest get revisit records that refer to it.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Other columns are ignored.
    """
    payload = null_to_empty("html").cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("sha1")
    )
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    response, request, metadata = _build_page_records(date)
    transactions = _mark_revisits(pages, min_revisit_bytes).withColumns(
        {
            "record_id": coalesce("record_id", uuid()),
            "digest": payload_digest(col("payload")),
            "url": _sanitise_url(),
        }
    )
    gzip_members = transactions.select(
        apply_in_slices(_compress_records, "binary", response, request, metadata).cast(
            "string"
        )
    )
    # Spark's text sink commits files safely on any file system. It writes bytes unchanged and appends the line
    # separator to each row, which restores the trailing zero byte that ``_compress_records`` strips.
    gzip_members.write.text(output_dir, lineSep="\0", compression="none")
    for path in glob_paths(pages.sparkSession, f"{output_dir}/part-*.txt"):
        rename(pages.sparkSession, path, path.removesuffix(".txt") + ".warc.gz")


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """For each duplicated payload, assign a ``record_id`` to the first page and set ``refers_to`` on the rest."""
    duplicate_payloads = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_page"), count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .select("sha1", "first_page", uuid().alias("original"))
    )
    duplicate_payloads = materialise(duplicate_payloads, "repeated-payloads")
    has_first_id = col("page_id").eqNullSafe(col("first_page"))
    row_number = F.row_number().over(Window.partitionBy("sha1").orderBy("url"))
    first_pages = (
        lookup_join(pages, duplicate_payloads, ["sha1"])
        .filter(has_first_id)
        .withColumn("is_first", row_number == 1)
    )
    other_pages = lookup_join(pages, duplicate_payloads, ["sha1"], "left").filter(
        col("original").isNull() | ~has_first_id
    )
    is_first = col("is_first")
    original_id = col("original")
    id_columns = {
        "record_id": when(is_first, original_id),
        "refers_to": when(~is_first, original_id),
    }
    return (
        other_pages.withColumn("is_first", lit(False))
        .unionByName(first_pages)
        .withColumns(id_columns)
    )


def _sanitise_url() -> Column:
    """Strip control characters and encode spaces in the URL, as they would break a header line or request target."""
    escaped = replace(
        regexp_replace("url", r"[\x00-\x1F\x7F]", ""), lit(" "), lit("%20")
    )
    return coalesce(nullif(escaped, lit("")), lit("about:blank"))


def _build_page_records(date: str) -> tuple[Column, Column, Column]:
    """Build the response (or revisit), request and metadata records for a page."""

    def build_record(
        record_type: Column | str,
        record_id: Column,
        block: Column,
        fields: dict[str, Column | str],
    ) -> Column:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _urn(record_id),
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        headers = _format_header_block(
            "WARC/1.1", common_fields | fields | {"Content-Length": octet_length(block)}
        )
        return concat(headers, block, lit(2 * CRLF.encode()))

    url = col("url")
    is_revisit = col("refers_to").isNotNull()
    http_headers = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    response = build_record(
        when(is_revisit, "revisit").otherwise("response"),
        col("record_id"),
        when(is_revisit, http_headers).otherwise(concat(http_headers, "payload")),
        {
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Refers-To": _urn(col("refers_to")),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "Content-Type": "application/http; msgtype=response",
        },
    )
    host, target = (
        regexp_extract(url, "^[^:/?#]+://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    concurrent_to = {"WARC-Concurrent-To": _urn(col("record_id"))}
    request_block = _format_header_block(
        concat(lit("GET /"), target, lit(" HTTP/1.1")), {"Host": host}
    )
    request = build_record(
        "request",
        uuid(),
        request_block,
        concurrent_to | {"Content-Type": "application/http; msgtype=request"},
    )
    metadata_block = concat_ws(
        "", concat(lit("page-id: "), col("page_id").cast("string"), lit(CRLF))
    ).cast("binary")
    metadata = build_record(
        "metadata",
        uuid(),
        metadata_block,
        concurrent_to | {"Content-Type": "application/warc-fields"},
    )
    return response, request, metadata


def _format_header_block(
    start_line: Column | str, fields: dict[str, Column | str]
) -> Column:
    """Format a header block: the start line, one line per non-null field, and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws(CRLF, lit(start_line), *lines, lit(CRLF)).cast("binary")


def _urn(identifier: Column) -> Column:
    return concat(lit("<urn:uuid:"), identifier, lit(">"))


def _compress_records(
    responses: pa.Array, requests: pa.Array, metadata: pa.Array
) -> pa.Array:
    """Compress each row into three gzip members and strip the final byte.

    That byte is the high byte of the metadata record's uncompressed size, which is zero because the record is short.
    """
    rows = zip(requests.to_pylist(), responses.to_pylist(), metadata.to_pylist())
    gzip_members = (
        b"".join(
            zlib.compress(record, GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
            for record in row
        )
        for row in rows
    )
    return pa.array([transaction[:-1] for transaction in gzip_members], pa.binary())
