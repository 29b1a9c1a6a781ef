"""TF-IDF matching fitted on the catalogue, so brands and abbreviations contribute without needing an embedding.

A lemma's weight is its term frequency times its smoothed inverse document frequency, and each vector is L2-normalised.
As with a pretrained model, the fitted weights are broadcast if they fit the broadcast limit and joined otherwise.
"""

import math
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    ln,
    lower,
    struct,
    zeroifnull,
)

from shelfmark.concurrency import run_in_parallel
from shelfmark.functions.text import tokens
from shelfmark.limits import fits_broadcast
from shelfmark.operators.grouping import lookup_join, union_all
from shelfmark.operators.lemmas import (
    explode_lemmas,
    apply_per_distinct_text,
    text_id,
    explode_tokens,
    with_lemma,
)
from shelfmark.operators.matrices import SparseVectors
from shelfmark.operators.vector_sources import VectorLoader, VectorSource
from shelfmark.sources.scratch import materialise
from shelfmark.sources.text_model import Dictionary

# All weights are positive, so two texts reach this score if and only if they share a lemma.
MIN_OVERLAP_SCORE = 1e-9


def fit_tfidf(catalogue_df: DataFrame, dictionary: Dictionary) -> VectorSource:
    """Fit a TF-IDF vector source for the matcher. Each distinct (product, text) pair with a lemma is one document."""
    doc_freqs = materialise(
        _document_frequencies(catalogue_df, dictionary), "lemma-frequencies"
    )
    vocabulary = (
        doc_freqs.dropna()
        .select("lemma")
        .union(dictionary.lemma_forms.select("form"))
        .toDF("token")
        .distinct()
    )
    table = lookup_join(
        with_lemma(vocabulary, dictionary), doc_freqs, ["lemma"], "left"
    )
    table = union_all(
        [table, dictionary.stop_words.select(lower("word").alias("token"))]
    )
    total_df = doc_freqs.filter("lemma IS NULL").agg(zeroifnull(F.sum("n_documents")))
    table, (n_documents,) = run_in_parallel(
        catalogue_df.sparkSession,
        [partial(materialise, table, "token-weights"), total_df.first],
    )
    idf = 1 + ln((n_documents + 1) / (zeroifnull("n_documents") + 1))
    can_broadcast = fits_broadcast(table, "octet_length(concat_ws('', token, lemma))")
    strategy = _BroadcastWeights if can_broadcast else _JoinedWeights
    return strategy(
        table.select("token", "lemma", idf.alias("weight")),
        1 + math.log(n_documents + 1),
    )


def _document_frequencies(catalogue_df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return ``n_documents`` per ``lemma``. The row with a null lemma holds the total document count."""
    documents = catalogue_df.select("scan_cd", "text", text_id()).dropDuplicates(
        ["scan_cd", "text_id"]
    )
    return (
        explode_lemmas(documents, dictionary)
        .select("scan_cd", "text_id", explode(array("lemma", lit(None))).alias("lemma"))
        .distinct()
        .groupBy("lemma")
        .agg(count("*").alias("n_documents"))
    )


class _TokenWeights(VectorSource):
    """Base TF-IDF source. ``table`` maps each known ``token`` to its ``lemma`` (null for stop words) and ``weight``.

    An out-of-vocabulary token is treated as its own lemma, with weight ``unseen_weight``.
    """

    column = "text"

    def __init__(self, table: DataFrame, unseen_weight: float) -> None:
        self.table = table
        self.unseen_weight = unseen_weight


class _BroadcastWeights(_TokenWeights):
    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.table.sparkSession.sparkContext.broadcast(
            self.table.toArrow().combine_chunks()
        )

    def task_input(self) -> Column:
        return tokens("text")

    def loader(self) -> VectorLoader:
        return partial(_compute_tfidf_vectors, self._broadcast, self.unseen_weight)


class _JoinedWeights(_TokenWeights):
    def before_shuffle(self, df: DataFrame) -> DataFrame:
        return apply_per_distinct_text(df, self._terms)

    def task_input(self) -> Column:
        return col("terms")

    def loader(self) -> VectorLoader:
        return lambda terms: SparseVectors.from_arrow(terms).scale_to_unit_length()

    def _terms(self, texts: DataFrame) -> DataFrame:
        term = struct(
            coalesce("lemma", "token"), coalesce("weight", lit(self.unseen_weight))
        )
        return (
            lookup_join(explode_tokens(texts), self.table, ["token"], "left")
            .filter("lemma IS NOT NULL OR weight IS NULL")
            .groupBy("text_id")
            .agg(collect_list(term).alias("terms"))
        )


def _compute_tfidf_vectors(
    table: Broadcast, unseen_weight: float, token_lists: pa.ListArray
) -> SparseVectors:
    all_tokens = token_lists.flatten()
    entries = table.value.take(pc.index_in(all_tokens, table.value["token"]))
    keep_mask = pc.or_(
        entries["lemma"].is_valid(), entries["weight"].is_null()
    ).to_numpy()
    lemmas = (
        pc.coalesce(entries["lemma"], all_tokens).filter(keep_mask).combine_chunks()
    )
    weights = entries["weight"].fill_null(unseen_weight).to_numpy()[keep_mask]
    lengths = np.bincount(
        token_lists.value_parent_indices().to_numpy()[keep_mask],
        minlength=len(token_lists),
    )
    return SparseVectors(lemmas, weights, lengths).scale_to_unit_length()
