"""Read WARC archives into a DataFrame with one row per record."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from shelfmark.llm.texts import SLICE_BYTES
from shelfmark.llm.warc_writer import payload_digest

HEADER_TERMINATOR = b"\r\n\r\n"

_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all ``.warc.gz`` and ``.warc`` files at ``path``, on any file system Spark supports.

    Each row has the source ``file``, the WARC ``headers`` as text, and columns for the most common headers. The content
    block is split into ``http_headers`` (HTTP messages only) and ``payload``. ``payload_bytes`` and ``payload_digest``
    are computed from the payload, while ``stated_digest`` comes from the record's header. A malformed archive raises
    an error that includes the file name.

    Compressed files are streamed, so a task parses one record at a time. Uncompressed files are loaded in full.
    """
    compressed = spark.read.text(
        path, lineSep=HEADER_TERMINATOR.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(path, format="binaryFile", pathGlobFilter="*.warc")
    chunks = compressed.select(col("_metadata.file_path"), col("value").cast("binary"))
    raw_records = chunks.union(uncompressed.select("path", "content")).mapInArrow(
        _parse_record_batches,
        "file string, headers string, http_headers string, payload binary",
    )
    return raw_records.select(
        first_header_value("WARC-Type").alias("record_type"),
        first_header_value("WARC-Record-ID").alias("record_id"),
        header_values("WARC-Concurrent-To").alias("concurrent_to"),
        first_header_value("WARC-Refers-To").alias("refers_to"),
        btrim(first_header_value("WARC-Target-URI"), lit("<>")).alias("url"),
        first_header_value("WARC-Date").try_cast("timestamp").alias("date"),
        regexp_replace(first_header_value("WARC-Payload-Digest"), "^sha1:", "").alias(
            "stated_digest"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        *raw_records.columns,
    )


def header_values(name: str, headers: Column | str = "headers") -> Column:
    """Extract all values of a field from WARC headers, HTTP headers or the body of a metadata record."""
    return regexp_extract_all(
        headers, lit(rf"(?imd)^{re.escape(name)}:[ \t]*([^\r\n]*)")
    )


def first_header_value(name: str, headers: Column | str = "headers") -> Column:
    """Return the first of :func:`header_values`, or null if the field is missing."""
    return get(header_values(name, headers), 0)


def _parse_record_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1]))
    buffered, n_bytes = [], 0
    for file, file_rows in groupby(rows, key=itemgetter(0)):
        for headers, block in _parse_records(
            (chunk.as_py() for _, chunk in file_rows), file
        ):
            http_headers, _, payload = (
                block.partition(HEADER_TERMINATOR)
                if _HTTP_CONTENT_TYPE.search(headers)
                else (None, None, block)
            )
            buffered.append(
                (
                    file,
                    _unfold_headers(headers),
                    None if http_headers is None else _unfold_headers(http_headers),
                    payload,
                )
            )
            n_bytes += len(headers) + len(block)
            if n_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffered)), schema=_RAW_RECORD_SCHEMA)
                buffered, n_bytes = [], 0
    if buffered:
        yield pa.record_batch(list(zip(*buffered)), schema=_RAW_RECORD_SCHEMA)


def _parse_records(chunks: Iterable[bytes], file: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's headers and content block from the chunks of a file split at some of its blank lines."""
    buffer = bytearray()
    headers = b""
    content_length = None
    for chunk in chunks:
        buffer += chunk + HEADER_TERMINATOR
        while (end := buffer.find(HEADER_TERMINATOR, content_length or 0)) >= 0:
            if content_length is not None:
                if end != content_length:
                    raise ValueError(
                        f"{file} has a record that does not end after its {content_length} bytes"
                    )
                yield headers, bytes(buffer[:end])
                content_length = None
            elif headers := bytes(buffer[:end]).lstrip(b"\r\n"):
                length_match = _CONTENT_LENGTH.search(headers)
                if not (headers.startswith(b"WARC/") and length_match):
                    raise ValueError(
                        f"{file} has no WARC record where one should begin: {headers[:40]!r}"
                    )
                content_length = int(length_match[1])
            del buffer[: end + len(HEADER_TERMINATOR)]
    if content_length is not None:
        raise ValueError(f"{file} ends in the middle of a record")


def _unfold_headers(headers: bytes) -> str:
    return _FOLDED_LINE.sub(" ", headers.decode(errors="replace"))
