"""Exact and near-duplicate removal, so that repeated texts are not overweighted.

Each text gets a MinHash signature (``marks``) over its word shingles. Texts in the same language that share a MinHash
value form a bucket, whose representative (``leader``) is the text with the lowest hash. A text is a near duplicate if
one other text represents at least a third of its buckets, as when the two share half their shingles. There are no
pairwise comparisons, so the cost is linear regardless of group size. The similarity is an estimate suitable for
statistics; :mod:`shelfmark.llm.jaccard_join` verifies similarity before removing a document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from shelfmark.llm.byte_grams import TextSelector
from shelfmark.llm.columns import with_lookup_struct, text_digest, unused_name
from shelfmark.llm.sieve import split_by_bloom_filter
from shelfmark.llm.texts import (
    apply_in_slices,
    segment_ids,
    splitmix64,
    struct_array,
    shingle_hashes,
    word_hashes,
)
from shelfmark.operators.arrays import as_lists, run_starts
from shelfmark.operators.grouping import lookup_join
from shelfmark.sources.scratch import materialise, scratch_scope

SHINGLE_WIDTH = 3
SIGNATURE_SIZE = 32


def dedup_key() -> Column:
    """Build a deduplication key from ``lang`` and ``text``. Null ``lang`` is its own group; null text equals empty."""
    return struct(
        col("lang").cast("string").alias("lang"), text_digest("text").alias("digest")
    )


def find_duplicates(docs: DataFrame, select: TextSelector) -> DataFrame:
    """Return ``key`` and ``is_near_copy`` for each selected text that is repeated or is a near duplicate.

    Texts shorter than one shingle are only checked for exact duplicates. The result is independent of row order.
    """
    sketch = apply_in_slices(
        partial(_sketch, select),
        "is_selected boolean, has_marks boolean, marks array<long>",
        "text",
    )
    sketches = docs.select(dedup_key().alias("key"), sketch.alias("sketch")).select(
        "key", "sketch.*"
    )
    with scratch_scope(docs.sparkSession) as scope:
        texts = materialise(sketches.filter("is_selected"), "marks").withColumn(
            "rank", xxhash64("key")
        )
        near_duplicates = _find_near_duplicates(texts.filter("has_marks")).withColumn(
            "is_near_copy", lit(True)
        )
        groups = (
            texts.groupBy("key", "rank")
            .count()
            .join(near_duplicates, "rank", "left")
            .fillna({"is_near_copy": False})
        )
        duplicates = groups.filter((col("count") > 1) | col("is_near_copy")).select(
            "key", "is_near_copy"
        )
        return scope.keep(materialise(duplicates, "copies"))


def remove_duplicates(df: DataFrame, key_col: str, duplicates: DataFrame) -> DataFrame:
    """Drop near duplicates and keep one row per other key in ``duplicates``. ``key_col`` holds :func:`dedup_key`."""
    match_col = unused_name("copy")
    candidates, unique_df = split_by_bloom_filter(
        df, duplicates.select(col("key").alias(key_col)), key_col
    )
    candidates = with_lookup_struct(
        candidates, col(key_col), duplicates, col("key"), match_col
    )
    filtered_df = candidates.filter(
        ~col(match_col)["is_near_copy"].eqNullSafe(True)
    ).drop(match_col)
    return unique_df.unionByName(filtered_df.dropDuplicates([key_col]))


def _find_near_duplicates(texts: DataFrame) -> DataFrame:
    """Return the ``rank`` of each text for which one other text represents at least a third of its MinHash buckets."""
    minhashes = texts.select(
        "rank", "key.lang", posexplode("marks").alias("place", "value")
    )
    minhashes = minhashes.select(
        "rank", "place", xxhash64("lang", "place", "value").alias("mark")
    )
    buckets = minhashes.groupBy("mark").agg(
        F.min("rank").alias("leader"), F.max("rank").alias("highest")
    )
    representatives = materialise(
        buckets.filter("leader < highest").drop("highest"), "leaders"
    )
    matches = lookup_join(
        split_by_bloom_filter(minhashes, representatives, "mark")[0],
        representatives,
        ["mark"],
    ).filter(col("leader") < col("rank"))
    overlaps = matches.groupBy("rank", "leader").agg(
        bit_or(expr("shiftleft(1L, place)")).alias("places")
    )
    return (
        overlaps.filter(3 * bit_count("places") >= SIGNATURE_SIZE)
        .select("rank")
        .distinct()
    )


def _sketch(select: TextSelector, texts: pa.Array) -> pa.StructArray:
    words, n_words = word_hashes(texts.fill_null(""))
    shingles, positions = shingle_hashes(words, n_words, SHINGLE_WIDTH)
    starts = run_starts(segment_ids(n_words)[positions])
    has_signature = n_words >= SHINGLE_WIDTH
    signatures = np.zeros((len(texts), SIGNATURE_SIZE), np.uint64)
    for i, multiplier in enumerate(
        splitmix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)) | 1
    ):
        signatures[has_signature, i] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    return struct_array(
        is_selected=select(texts),
        has_marks=has_signature,
        marks=as_lists(signatures.view(np.int64)),
    )
