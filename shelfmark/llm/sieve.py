"""A blocked Bloom filter in Spark SQL, used before a join to avoid shuffling rows that cannot match."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from shelfmark.limits import BROADCAST_BYTES

KEYS_PER_WORD, BITS_PER_KEY = 4, 4

# Memory footprint of one 64-bit filter word in a broadcast table.
BYTES_PER_WORD = 48


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose ``join_key`` may be in ``build_df`` and rows whose key definitely is not.

    The filter size is capped at the broadcast limit. Beyond that, extra keys only raise the false positive rate.
    """
    n_words = (
        min(
            build_df.count() // KEYS_PER_WORD,
            BROADCAST_BYTES.of(probe_df.sparkSession) // BYTES_PER_WORD,
        )
        + 1
    )
    key_hash = xxhash64(join_key)
    word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % n_words
    bit_positions = (
        (shiftrightunsigned(key_hash, 6 * i) % 64).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    joined_df = probe_df.withColumn("_word", word_index).join(
        broadcast(bloom_df), "_word", "left"
    )
    might_match = zeroifnull("_bits").bitwiseAND(key_mask) == key_mask
    return joined_df.filter(might_match).drop(*bloom_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)
