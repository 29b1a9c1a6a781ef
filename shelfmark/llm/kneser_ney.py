"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), one per language in a corpus.

The models predict UTF-8 bytes, so they need no vocabulary and work with any script. Each n-gram is packed into an
integer with its last byte least significant: a shift gives its context, and a mask gives its lower-order backoff
n-gram. Spark counts the n-grams and estimates their weights; tasks then score texts using sorted hash arrays.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    forall,
    least,
    length,
    lit,
    log,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfmark.limits import BROADCAST_BYTES
from shelfmark.llm.byte_grams import (
    SCORE_TYPE,
    UNIFORM_BYTE_PROBABILITY,
    HashArrays,
    TextSelector,
    count_batches,
    score_texts,
)
from shelfmark.llm.columns import (
    with_lookup_struct,
    null_to_empty,
    text_digest,
    unused_name,
    with_struct_fields,
)
from shelfmark.llm.texts import TextMetrics, apply_in_slices
from shelfmark.operators.grouping import lookup_join, union_all
from shelfmark.sources.scratch import materialise, scratch_scope

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Memory used per n-gram while building the hash arrays.
BYTES_PER_NGRAM = 64


@dataclass(frozen=True)
class LanguageModels:
    """Per-language byte n-gram models.

    P(byte | context) = the n-gram's ``share`` + the context's ``backoff`` * P(byte | shorter context).

    ``ngrams`` holds both weights and the raw count (``seen``), keyed by ``language`` (a hash), ``n`` and ``gram``. It
    can be saved like any other table.
    """

    ngrams: DataFrame
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 5,
        min_count: int = 1,
        select: TextSelector | None = None,
    ) -> "LanguageModels":
        """Fit one model per ``lang`` on ``text``. A null language gets its own model; null text is treated as empty.

        N-grams that occur fewer than ``min_count`` times are pruned, and their probability mass goes to the backoff.
        Prefer passing Python filters as ``select`` so that they run in the same worker as the counting.
        """
        if not 1 <= order <= 7:
            raise ValueError(f"order must be from 1 to 7, not {order}")
        partial_counts = docs.select(
            "text", _language_hash().alias("language")
        ).mapInArrow(
            partial(count_batches, order=order, select=select),
            "language long, gram long, seen long",
        )
        with scratch_scope(docs.sparkSession) as scope:
            raw_counts = materialise(
                partial_counts.groupBy("language", "gram").agg(
                    F.sum("seen").alias("seen")
                ),
                "ngram-counts",
            )
            return cls(
                scope.keep(
                    materialise(
                        _estimate_ngram_weights(
                            _adjusted_counts(raw_counts, order), min_count
                        ),
                        "ngrams",
                    )
                ),
                order,
            )

    def with_perplexity(
        self, docs: DataFrame, also: TextMetrics | None = None
    ) -> DataFrame:
        """Add each text's per-byte ``perplexity``, including end-of-text. Languages without a model score 256.

        If the models are too large to broadcast in full, only the most frequent n-grams are broadcast. The few
        remaining n-grams in each text are looked up with a join, which gives the same results. The fields of ``also``
        are added as well, computed by the same worker.
        """
        spark = docs.sparkSession
        min_broadcast_count = self._fewest_sightings(
            BROADCAST_BYTES.of(spark) // BYTES_PER_NGRAM
        )
        frequent_ngrams = self.ngrams.filter(col("seen") >= min_broadcast_count).drop(
            "seen"
        )
        broadcast_arrays = spark.sparkContext.broadcast(
            tuple(HashArrays.of(frequent_ngrams.toArrow()))
        )
        score_fn = partial(
            score_texts, broadcast_arrays, self.order, min_broadcast_count == 1
        )
        score_col = unused_name("score")

        def compute_metrics_and_score(
            texts: pa.Array, languages: pa.Array
        ) -> pa.StructArray:
            metrics = pa.RecordBatch.from_struct_array(also.function(texts))
            return metrics.append_column(
                score_col, score_fn(texts, languages)
            ).to_struct_array()

        if min_broadcast_count > 1:
            join_key = struct(
                _language_hash().alias("language"), text_digest("text").alias("digest")
            )
            partial_scores = docs.select(
                join_key.alias("key"),
                apply_in_slices(score_fn, SCORE_TYPE, "text", _language_hash()).alias(
                    "score"
                ),
            )
            scored = with_lookup_struct(
                docs,
                join_key,
                self._completed(materialise(partial_scores, "partial-scores")),
                col("key"),
                score_col,
            )
            scored = with_struct_fields(scored, also.of("text")) if also else scored
        elif also:
            fields = f"{also.fields}, {score_col} struct<{SCORE_TYPE}>"
            scored = with_struct_fields(
                docs,
                apply_in_slices(
                    compute_metrics_and_score, fields, "text", _language_hash()
                ),
            )
        else:
            scored = docs.withColumn(
                score_col,
                apply_in_slices(score_fn, SCORE_TYPE, "text", _language_hash()),
            )
        n_predicted = octet_length(null_to_empty("text")) + 1
        return scored.withColumn(
            "perplexity", exp(col(score_col)["cost"] / n_predicted)
        ).drop(score_col)

    def _fewest_sightings(self, max_ngrams: int) -> int:
        """Return the smallest power-of-two count threshold that keeps at most ``max_ngrams`` n-grams."""
        histogram = self.ngrams.groupBy(length(F.bin("seen"))).count().collect()
        return next(
            2**bits
            for bits in range(63)
            if sum(n for bit_length, n in histogram if bit_length > bits) <= max_ngrams
        )

    def _completed(self, partial_scores: DataFrame) -> DataFrame:
        """Return the total ``cost`` per ``key``, joining to the model table for n-grams that were not broadcast."""
        unique_scores = partial_scores.select(
            "key", "key.language", "score.*"
        ).dropDuplicates(["key"])
        unscored_ngrams = unique_scores.select(
            "key", "language", explode("rest").alias("longest")
        )
        terms = unscored_ngrams.select("language", "longest").distinct()
        terms = terms.withColumn("n", explode(sequence(lit(1), lit(self.order))))
        terms = terms.withColumn("gram", _ngram_suffix("longest", col("n"))).withColumn(
            "context", shiftright("gram", 8)
        )
        backoffs = self.ngrams.select(
            "language", "n", shiftright("gram", 8).alias("context"), "backoff"
        ).distinct()
        terms = lookup_join(
            terms, self.ngrams.drop("backoff"), ["language", "n", "gram"], "left"
        )
        terms = lookup_join(
            terms, backoffs, ["language", "n", "context"], "left"
        ).fillna({"share": 0, "backoff": 1})
        backoff_chain = sort_array(collect_list(struct("n", "share", "backoff")))
        probability = aggregate(
            backoff_chain,
            lit(UNIFORM_BYTE_PROBABILITY),
            lambda acc, term: term["share"] + term["backoff"] * acc,
        )
        costs = terms.groupBy("language", "longest").agg(
            (-log(probability)).alias("cost")
        )
        partial_costs = [
            unique_scores,
            lookup_join(unscored_ngrams, costs, ["language", "longest"]),
        ]
        return (
            union_all(df.select("key", "cost") for df in partial_costs)
            .groupBy("key")
            .agg(F.sum("cost").alias("cost"))
        )


def _language_hash() -> Column:
    return xxhash64(col("lang").cast("string"))


def _ngram_suffix(ngram_col: str, n: Column) -> Column:
    return col(ngram_col) % F.pow(256, n).cast("long")


def _adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of all orders. For lower orders, ``count`` is the continuation count: distinct preceding bytes."""
    order_counts = counts = raw_counts.withColumns(
        {"n": lit(order), "count": col("seen")}
    )
    for n in range(order - 1, 0, -1):
        by_suffix = order_counts.groupBy(
            "language", _ngram_suffix("gram", lit(n)).alias("gram")
        )
        order_counts = by_suffix.agg(
            F.sum("seen").alias("seen"),
            lit(n).alias("n"),
            F.count("seen").alias("count"),
        )
        counts = counts.unionByName(order_counts)
    return materialise(counts, "adjusted-counts")


def _estimate_ngram_weights(counts: DataFrame, min_count: int) -> DataFrame:
    count = col("count")
    meets_min_count = col("seen") >= min_count
    count_of_counts = {k: count_if(count == k) for k in (1, 2, 3, 4)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = array(
        *(
            k - (k + 1) * scale * try_divide(count_of_counts[k + 1], count_of_counts[k])
            for k in (1, 2, 3)
        )
    )
    estimates_valid = forall(estimates, lambda discount: discount > 0) & (
        count_of_counts[4] > 0
    )
    discounts = counts.groupBy("language", "n").agg(
        when(estimates_valid, estimates)
        .otherwise(lit(list(DEFAULT_DISCOUNTS)))
        .alias("discounts")
    )
    discount = when(
        meets_min_count, col("discounts")[least(count, lit(3)) - 1]
    ).otherwise(count)
    # Frequent contexts cannot skew the window: each context has at most 256 n-grams.
    context_window = Window.partitionBy("language", "n", shiftright("gram", 8)).orderBy(
        "gram"
    )
    context_window = context_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(count).over(context_window)
    weighted_ngrams = lookup_join(
        counts, materialise(discounts, "discounts"), ["language", "n"]
    ).withColumns(
        {
            "share": (count - discount) / total,
            "backoff": F.sum(discount).over(context_window) / total,
        }
    )
    weight_cols = (col(name).cast("float") for name in ("share", "backoff"))
    return weighted_ngrams.filter(meets_min_count).select(
        "language", "n", "gram", "seen", *weight_cols
    )
