"""Language identification using a classifier trained on labelled documents.

Each text is represented as a TF-IDF vector of hashed character n-grams. Document frequencies are computed over all
labelled documents. The classifier is trained on a bounded sample using iterative parameter mixing (McDonald et al.,
2010): each shard runs :mod:`FTRL <shelfmark.llm.ftrl>` from the same state, and Spark averages the updates.
A fifth of the sample is held out to calibrate the scores.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_max,
    array_position,
    array_repeat,
    col,
    count,
    exp,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shelfmark.limits import BROADCAST_BYTES
from shelfmark.llm.columns import unused_name, with_struct_fields
from shelfmark.llm.ftrl import FtrlOptimiser, SparseRows, fit_temperature
from shelfmark.llm.texts import (
    apply_in_slices,
    code_points,
    segment_offsets,
    segment_sums,
    iter_slices,
)
from shelfmark.operators.arrays import as_lists, as_matrix, run_starts
from shelfmark.operators.grouping import top_k_per_group
from shelfmark.sources.scratch import materialise

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
CALIBRATION_FOLDS = 5
SHARD_CHARS = 2**22

_SPARSE_ENTRY_SCHEMA = "cell long, value double"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a language identifier.

    ``sample_size`` caps the number of whole documents sampled, split evenly across languages.
    N-grams have up to ``longest_gram`` characters and are hashed to ``feature_bits`` bits.
    """

    sample_size: int = 10_000
    longest_gram: int = 3
    feature_bits: int = 17
    epochs: int = 3
    optimiser: FtrlOptimiser = FtrlOptimiser()


@dataclass(frozen=True)
class NgramFeaturiser:
    """TF-IDF over hashed character n-grams. Text is lowercased, and ASCII non-letters are treated as spaces."""

    longest_gram: int
    bits: int
    idf: np.ndarray | None = None

    def counts(self, texts: pa.Array) -> SparseRows:
        chars, lengths = code_points(
            [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
        )
        is_separator = (chars < ord("a")) | ((chars > ord("z")) & (chars < 128))
        is_repeated_separator = is_separator & np.roll(is_separator, 1)
        is_repeated_separator[segment_offsets(lengths)[:-1]] = False
        chars = np.where(is_separator, ord(" "), chars)[~is_repeated_separator]
        lengths = segment_sums(~is_repeated_separator, lengths)

        key_type = np.min_scalar_type(len(texts) << self.bits)
        row_start_keys = np.arange(len(texts) + 1, dtype=key_type) << self.bits
        row_prefixes = np.repeat(row_start_keys[:-1], lengths)
        hashes = np.ones(len(chars), np.uint32)
        keys = []
        for offset in range(min(self.longest_gram, len(chars))):
            ngram_count = len(chars) - offset
            hashes = (
                hashes[:ngram_count] ^ hashes[:ngram_count] >> 15 ^ chars[offset:]
            ) * np.uint32(0x9E3779B1)
            keys.append(
                (row_prefixes[offset:] | hashes >> 32 - self.bits)[
                    row_prefixes[offset:] == row_prefixes[:ngram_count]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        starts = run_starts(keys)
        features = (keys[starts] & (2**self.bits - 1)).astype(np.intp)
        return SparseRows(
            features,
            np.diff(starts, append=len(keys)),
            np.diff(keys[starts].searchsorted(row_start_keys)),
        )

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalised TF-IDF vectors with log-scaled term frequencies."""
        features, counts, lengths = self.counts(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        norms = np.sqrt(segment_sums(values**2, lengths)).astype(np.float32)
        return SparseRows(features, values / np.repeat(norms, lengths), lengths)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Linear language classifier. ``weights`` has one row per feature and one column per entry in ``languages``."""

    languages: list[str]
    features: NgramFeaturiser
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``. Other columns are ignored.

        Documents are sampled by text hash and deduplicated, so the sample does not depend on row order.
        """
        labelled = docs.select("text", "lang").filter(
            col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
        )
        max_languages = BROADCAST_BYTES.of(docs.sparkSession) // (
            8 << config.feature_bits
        )
        language_counts = labelled.groupBy("lang").agg(
            count("*"), approx_count_distinct("text")
        )
        language_counts = language_counts.orderBy("lang").take(max_languages + 1)
        if len(language_counts) > max_languages:
            raise ValueError(
                f"over {max_languages} languages: lower feature_bits or raise {BROADCAST_BYTES.key}"
            )
        features = NgramFeaturiser(config.longest_gram, config.feature_bits)
        if not language_counts:
            return cls([], features, np.zeros((2**features.bits, 0), np.float32))

        languages, doc_counts, distinct_counts = map(list, zip(*language_counts))
        features = replace(
            features, idf=_compute_idf(labelled, features, sum(doc_counts))
        )
        sample = _sample_by_language(
            labelled, languages, distinct_counts, config.sample_size
        )
        is_held_out = pmod("draw", lit(CALIBRATION_FOLDS)) == 0
        model = cls(
            languages,
            features,
            _fit_weights(sample.filter(~is_held_out), features, len(languages), config),
        )
        held_out = sample.filter(is_held_out).select(
            "draw", "class", model._logits(docs).alias("logits")
        )
        held_out = held_out.toArrow().sort_by(
            [("draw", "ascending"), ("class", "ascending")]
        )
        logits = as_matrix(held_out["logits"].combine_chunks())
        return replace(
            model, temperature=fit_temperature(logits, held_out["class"].to_numpy())
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability ``score``, using the full ``text`` as the only input.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first. Rows are scored independently, without a shuffle.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return with_struct_fields(docs, undetermined)
        logits_col = unused_name("logits")
        max_logit = array_max(logits_col)
        shifted_logits = zip_with(
            logits_col,
            array_repeat(max_logit, len(self.languages)),
            lambda logit, maximum: logit - maximum,
        )
        sum_exp = aggregate(
            shifted_logits,
            lit(0.0),
            lambda acc, logit: acc + exp(logit / self.temperature),
        )
        language = lit(self.languages)[array_position(logits_col, max_logit) - 1]
        prediction = when(
            col("text").rlike(LETTER_PATTERN),
            struct(language.alias("lang_pred"), (1 / sum_exp).alias("score")),
        )
        return with_struct_fields(
            docs.withColumn(logits_col, self._logits(docs)),
            prediction.otherwise(undetermined),
        ).drop(logits_col)

    def _logits(self, docs: DataFrame) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features.idf, self.weights)
        )
        return apply_in_slices(
            partial(_logits, replace(self.features, idf=None), broadcast_model),
            "array<double>",
            "text",
        )


def _logits(
    features: NgramFeaturiser, shared: Broadcast, texts: pa.Array
) -> pa.ListArray:
    idf, weights = shared.value
    return as_lists(replace(features, idf=idf).vectors(texts).times(weights))


def _compute_idf(
    labelled: DataFrame, features: NgramFeaturiser, n_docs: int
) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2**features.bits)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                doc_freqs += np.bincount(
                    features.counts(batch["text"][row_slice]).features,
                    minlength=len(doc_freqs),
                )
        yield from _to_sparse_entries(doc_freqs).to_batches()

    doc_freqs = _sum_sparse_entries(
        labelled.select("text").mapInArrow(count_doc_freqs, _SPARSE_ENTRY_SCHEMA),
        (2**features.bits,),
    )
    return (np.log((1 + n_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def _sample_by_language(
    labelled: DataFrame, languages: list[str], distinct_counts: list[int], size: int
) -> DataFrame:
    """Sample the texts with the lowest hashes in each language. A conservative pre-filter reduces the shuffle size."""
    quota = max(size // len(languages), 1)
    class_index = array_position(lit(languages), col("lang")) - 1
    hashed_docs = labelled.select(
        "text", class_index.alias("class"), xxhash64("text").alias("draw")
    )
    sampling_rates = lit([(1.5 * quota + 30) / max(n, 1) for n in distinct_counts])
    candidates = hashed_docs.filter(
        col("draw") / 2.0**64 + 0.5 < sampling_rates[col("class")]
    ).distinct()
    return materialise(
        top_k_per_group(candidates, ["class"], ["draw"], quota), "sample"
    )


def _fit_weights(
    sample: DataFrame, features: NgramFeaturiser, n_classes: int, config: TrainingConfig
) -> np.ndarray:
    n_shards = math.ceil(
        (sample.agg(F.sum(length("text"))).first()[0] or 1) / SHARD_CHARS
    )
    state = np.zeros((2**features.bits, 2, n_classes), np.float32)
    for epoch in range(config.epochs):
        broadcast_state = sample.sparkSession.sparkContext.broadcast(state)
        train_fn = partial(_train_on_shard, features, config.optimiser, broadcast_state)
        shuffled = sample.withColumn("turn", xxhash64("draw", "class", lit(epoch)))
        shards = shuffled.withColumn("shard", pmod("turn", lit(n_shards))).repartition(
            n_shards, "shard"
        )
        deltas = shards.groupBy("shard").applyInArrow(
            lambda shard: train_fn(shard), _SPARSE_ENTRY_SCHEMA
        )
        state = state + (_sum_sparse_entries(deltas, state.shape) / n_shards).astype(
            np.float32
        )
        broadcast_state.destroy()
    return config.optimiser.weights(state)


def _train_on_shard(
    features: NgramFeaturiser,
    optimiser: FtrlOptimiser,
    shared: Broadcast,
    shard: pa.Table,
) -> pa.Table:
    state = shared.value.copy()
    shard = pa.concat_batches(shard.sort_by("turn").to_batches())
    for row_slice in iter_slices(shard["text"]):
        optimiser.learn(
            state,
            features.vectors(shard["text"][row_slice]),
            shard["class"][row_slice].to_numpy(),
        )
    return _to_sparse_entries(state - shared.value)


def _to_sparse_entries(values: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(values)
    return pa.table(
        {"cell": indices, "value": values.ravel()[indices].astype(np.float64)}
    )


def _sum_sparse_entries(entries: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum per-task sparse entries into a dense array via a shuffle. Decimals make the sum order-independent."""
    sums = entries.groupBy("cell").agg(
        F.sum(col("value").cast("decimal(24, 9)")).cast("double").alias("value")
    )
    sums, dense = sums.toArrow(), np.zeros(shape)
    dense.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return dense
