"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over the word shingles of texts.

In each tree, a text's label is a sequence of MinHash digits packed into an integer, most significant digit first.
Sorting the labels flattens the prefix trie, so the leaves under any node are contiguous. Two texts are a candidate pair
if they share a node. The search starts with full labels and shortens the prefixes, tree by tree, until it reaches the
target recall. Recall is estimated on the corpus by querying each text with a probe: a synthetic near-duplicate that
just meets the similarity threshold.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr, posexplode

from shelfmark.llm.texts import (
    apply_in_slices,
    segment_offsets,
    segment_ids,
    splitmix64,
    struct_array,
    shingle_hashes,
    word_hashes,
)
from shelfmark.operators.arrays import as_lists, concatenated_ranges, run_starts
from shelfmark.operators.grouping import lookup_join
from shelfmark.sources.scratch import materialise

DIGITS, DIGIT_BITS = 7, 9


@dataclass(frozen=True)
class LshForest:
    """Finds pairs whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; more similar pairs have higher recall.
    More ``trees`` achieve the same recall with longer prefixes, and therefore fewer false positives.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.99999
    trees: int = 32

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.width >= 1
            and 1 <= self.trees <= 63
        ):
            raise ValueError(
                f"needs 0 < threshold <= 1, 0 < recall < 1, width >= 1 and 1 to 63 trees: {self}"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's 64-bit hash and text index. Short, non-empty texts are padded to one shingle."""
        words, n_words = word_hashes(texts)
        n_padded = np.where(n_words > 0, np.maximum(n_words, self.width), 0)
        padded = np.zeros(n_padded.sum(), np.uint64)
        padded[concatenated_ranges(segment_offsets(n_padded)[:-1], n_words)] = words
        return shingle_hashes(padded, n_padded, self.width)[0], segment_ids(
            np.maximum(n_padded - self.width + 1, 0)
        )

    def sketch(self, text: Column | str) -> Column:
        """Compute a text's ``n_shingles``, ``labels`` and ``found_at``, the first search step its probe matches at."""
        return apply_in_slices(
            self._sketch, "n_shingles long, labels array<long>, found_at long", text
        )

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        hashes, text_indices = self.shingles(texts)
        keys = np.sort(text_indices.view(np.uint64) << 32 | hashes >> 32)
        keys = keys[run_starts(keys)]
        sizes = np.bincount((keys >> 32).view(np.int64), minlength=len(texts))

        # The probe is the shortest prefix of a text's sorted shingles that meets the threshold.
        starts = segment_offsets(sizes)[:-1]
        has_words = sizes > 0
        probe_ends = starts + np.ceil(np.round(sizes * self.threshold, 9)).astype(
            np.int64
        )
        boundaries = np.column_stack([starts, probe_ends])[has_words].ravel()
        values = np.append(keys, keys[-1:]).astype(np.uint32)
        multipliers = (
            splitmix64(np.arange(1, self.trees * DIGITS + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minima = np.zeros((len(texts), 2, len(multipliers)), np.uint64)
        for hash_index, multiplier in enumerate(multipliers):
            minima[has_words, :, hash_index] = np.minimum.reduceat(
                values * multiplier, boundaries
            ).reshape(-1, 2)
        probe_minhashes = minima[:, 0]
        text_minhashes = np.where(
            (probe_ends < starts + sizes)[:, None], minima.min(axis=1), probe_minhashes
        )

        text_digits, probe_digits = splitmix64(
            np.stack([text_minhashes, probe_minhashes])
        ).reshape(2, -1, self.trees, DIGITS) >> (64 - DIGIT_BITS)
        match_lengths = np.logical_and.accumulate(
            text_digits == probe_digits, axis=2
        ).sum(axis=2)
        found_at = ((DIGITS - match_lengths) * self.trees + np.arange(self.trees)).min(
            axis=1
        )
        labels = (
            text_digits.view(np.int64) << prefix_shifts(range(1, DIGITS + 1))
        ).sum(axis=2)
        return struct_array(
            n_shingles=sizes, labels=as_lists(labels), found_at=found_at
        )


def prefix_lengths(forest: LshForest, sketches: DataFrame) -> list[int]:
    """Return the prefix length that candidates must share in each tree to reach the target recall.

    A small corpus has too few probes to measure a low miss rate. The estimate is therefore smoothed with pseudo-counts
    at the theoretical miss rate, using as many as it would take to expect three misses at the target recall.
    """
    hits_by_step = dict(sketches.groupBy("found_at").count().collect())
    n_probes = n_missed = sum(hits_by_step.values())
    pseudo_count = 3 / (1 - forest.recall)
    lengths = np.full(forest.trees, np.inf)
    for step in range((DIGITS + 1) * forest.trees):
        level, tree = divmod(step, forest.trees)
        lengths[tree] = DIGITS - level
        n_missed -= hits_by_step.get(step, 0)
        miss_rate = (
            n_missed + pseudo_count * np.prod(1 - forest.threshold**lengths)
        ) / (n_probes + pseudo_count)
        if miss_rate <= 1 - forest.recall:
            break
    return [int(length) for length in lengths if length <= DIGITS]


def neighbourhoods(
    forest: LshForest, sketches: DataFrame, lengths: list[int]
) -> DataFrame:
    """Group candidate texts into ``anchor, text_id, trees`` rows instead of enumerating pairs.

    A node's anchor is its minimum ``text_id``. Nodes with the same anchor form one neighbourhood, so similar texts are
    grouped roughly once rather than once per tree. ``trees`` is a bitmask of which of these nodes contain the text.
    """
    leaves = sketches.select(
        "text_id", posexplode(F.slice("labels", 1, len(lengths))).alias("tree", "label")
    )
    sorted_leaves = leaves.repartitionByRange(
        "tree", "label", "text_id"
    ).sortWithinPartitions("tree", "label")
    filter_collisions = partial(_filter_colliding_leaves, shifts=prefix_shifts(lengths))
    colliding_leaves = materialise(
        sorted_leaves.mapInArrow(
            filter_collisions, "text_id long, tree int, prefix long"
        ),
        "leaves",
    )
    nodes = colliding_leaves.groupBy("tree", "prefix").agg(
        F.min("text_id").alias("anchor"), count("*").alias("n_leaves")
    )
    members = lookup_join(
        colliding_leaves, nodes.filter("n_leaves > 1"), ["tree", "prefix"]
    )
    return members.groupBy("anchor", "text_id").agg(
        bit_or(expr("shiftleft(1L, tree)")).alias("trees")
    )


def prefix_shifts(lengths: Iterable[int]) -> np.ndarray:
    """Return the right shifts, in bits, that truncate labels to the given prefix lengths."""
    return (DIGITS - np.array(lengths)) * DIGIT_BITS


def _filter_colliding_leaves(
    batches: Iterable[pa.RecordBatch], shifts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Keep the sorted leaves that share a node with an adjacent leaf.

    The first and last leaf of each batch are always kept, because they may collide across the batch boundary.
    """
    for batch in batches:
        trees = batch["tree"].to_numpy()
        prefixes = batch["label"].to_numpy() >> shifts[trees]
        matches_next = np.concatenate(
            [[True], (np.diff(prefixes) == 0) & (np.diff(trees) == 0), [True]]
        )
        batch = batch.drop_columns("label").append_column("prefix", pa.array(prefixes))
        yield batch.filter(matches_next[:-1] | matches_next[1:])
