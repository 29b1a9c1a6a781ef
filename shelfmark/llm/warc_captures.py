"""Assemble WARC records into one nested row per capture.

The direction of references varies by crawler: a request may reference its response or vice versa, and metadata may
reference either. Two records are therefore linked if either lists the other in ``WARC-Concurrent-To``, regardless of
where they are in the archives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
)

from shelfmark.operators.grouping import first_per, lookup_join, semi_join, union_all
from shelfmark.sources.scratch import materialise

CAPTURE_TYPES = ("response", "resource", "revisit")

_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")
_CAPTURE_COLUMNS = (
    "record_type",
    "url",
    "date",
    "http_headers",
    "refers_to",
    "stated_digest",
    *_PAYLOAD_COLUMNS,
)


def assemble_captures(
    records_df: DataFrame, *, keep_payloads: bool = True
) -> DataFrame:
    """Return one row per response, resource or revisit record from :func:`~shelfmark.llm.warc_reader.read_records`.

    Each row has the capture's ``record_id``, ``record_type``, ``url`` and ``date``, plus:

    - ``request``: the first request's id and HTTP headers, or null;
    - ``response``: the HTTP headers, and the ``payload`` with its size and digest;
    - ``metadata``: the id and the text of each metadata record;
    - ``original``: for a revisit, the id, url and metadata of the capture whose payload it shares.

    A revisit's payload is resolved by the record id it refers to, or by its digest if it has no such reference. The
    payload is null if no record matches. Records are deduplicated, and those not linked to any capture are dropped.
    With ``keep_payloads=False``, only sizes and digests are kept, and no payload is written or shuffled.
    """
    record_type = col("record_type")
    records_df = records_df.filter(col("record_id").isNotNull()).select(
        "record_id",
        "concurrent_to",
        when(
            record_type == "metadata", make_valid_utf8(col("payload").cast("string"))
        ).alias("fields"),
        *_CAPTURE_COLUMNS,
    )
    records_df = records_df.withColumn(
        "payload",
        when(record_type.isin(*CAPTURE_TYPES) & keep_payloads, col("payload")),
    )
    records_df = materialise(records_df, "records")
    captures_df = records_df.filter(record_type.isin(*CAPTURE_TYPES))

    links_df = captures_df.select(
        col("record_id").alias("capture"),
        _build_link_keys(own="capture", named="companion"),
    )
    requests_df = _join_related_records(
        records_df.filter(record_type == "request"), "http_headers", links_df
    )
    links_df = links_df.union(
        requests_df.select("capture", concat(lit("capture"), "part.record_id"))
    )
    metadata_df = _join_related_records(
        records_df.filter(record_type == "metadata"), "fields", links_df
    )
    capture_fields_df = captures_df.select(
        col("record_id").alias("capture"), struct(*_CAPTURE_COLUMNS).alias("own")
    )
    combined_df = union_all(
        [
            capture_fields_df,
            requests_df.toDF("capture", "request"),
            metadata_df.toDF("capture", "metadata"),
        ]
    )
    assembled_df = combined_df.groupBy(col("capture").alias("record_id")).agg(
        F.min("own").alias("own"),
        F.min("request").alias("request"),
        sort_array(collect_set("metadata")).alias("metadata"),
    )
    return _resolve_revisits(
        materialise(
            assembled_df.select("record_id", "own.*", "request", "metadata"), "captures"
        )
    )


def _build_link_keys(own: str, named: str) -> Column:
    """Explode a record into ``link`` join keys: its id prefixed with ``own``, and each referenced id with ``named``.

    The prefixes encode each record's expected role, so one side of a match is always a record's own id. This avoids a
    many-to-many join between records that all reference the same third record.
    """
    referenced_keys = transform(
        "concurrent_to", lambda referenced_id: concat(lit(named), referenced_id)
    )
    return explode(array_append(referenced_keys, concat(lit(own), "record_id"))).alias(
        "link"
    )


def _join_related_records(
    related_df: DataFrame, value_col: str, links_df: DataFrame
) -> DataFrame:
    """Join related records to each linked ``capture``, with their id and ``value_col`` in a ``part`` struct."""
    keyed_df = related_df.select(
        struct("record_id", value_col).alias("part"),
        _build_link_keys(own="companion", named="capture"),
    )
    return keyed_df.join(links_df, "link").select("capture", "part")


def _resolve_revisits(captures_df: DataFrame) -> DataFrame:
    is_revisit = col("record_type") == "revisit"
    revisits_df = (
        captures_df.filter(is_revisit)
        .withColumn("name", coalesce("refers_to", "stated_digest"))
        .drop(*_PAYLOAD_COLUMNS)
    )
    lookup_keys = explode(
        array("record_id", coalesce("stated_digest", "payload_digest"))
    )
    originals_df = captures_df.filter(~is_revisit).withColumn("name", lookup_keys)
    originals_df = first_per(
        semi_join(originals_df, revisits_df, ["name"]), ["name"], ["record_id"]
    )
    originals_df = originals_df.select(
        "name",
        struct("record_id", "url", "metadata").alias("original"),
        *_PAYLOAD_COLUMNS,
    )
    resolved_df = lookup_join(
        revisits_df, materialise(originals_df, "originals"), ["name"], "left"
    )
    response = struct("http_headers", *_PAYLOAD_COLUMNS).alias("response")
    return union_all([captures_df.filter(~is_revisit), resolved_df]).select(
        "record_id",
        "record_type",
        "url",
        "date",
        "request",
        response,
        "metadata",
        "original",
    )
