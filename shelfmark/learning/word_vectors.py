"""Word vectors trained on the catalogue's texts, so the vocabulary includes its brands and abbreviations.

Uses reflective random indexing (Cohen, Schvaneveldt and Widdows, 2010). Lemma vectors are initialised randomly. Each
pass computes a text's vector as the sum of its lemma vectors, then updates each lemma to the mean of its text vectors.
One pass captures direct co-occurrence; a second also captures words that appear in similar contexts, which matters
more as the catalogue grows. Each pass is a single aggregation over the words, with no word pairs to generate and no
parameters to synchronise.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    sequence,
    signum,
    sqrt,
    transform,
    xxhash64,
)

from shelfmark.functions.vectors import normalise, vector_mean
from shelfmark.operators.grouping import rebalance_for_parallelism
from shelfmark.operators.lemmas import lemma_counts, explode_lemmas
from shelfmark.operators.vectorise import vectoriser_for
from shelfmark.sources.scratch import materialise
from shelfmark.sources.text_model import Dictionary, TextModel


def train_word_vectors(
    df: DataFrame,
    dictionary: Dictionary,
    dimensions: int = 64,
    min_count: int = 5,
    n_passes: int = 2,
) -> DataFrame:
    """Return ``lemma, n_occurrences, embedding`` for lemmas that occur at least ``min_count`` times in ``text``."""
    texts = rebalance_for_parallelism(df.select("text"))
    vocabulary = lemma_counts(texts, dictionary).filter(
        col("n_occurrences") >= min_count
    )
    random_signs = transform(
        sequence(lit(1), lit(dimensions)), lambda dim: signum(xxhash64("lemma", dim))
    )
    vectors = vocabulary.withColumn("embedding", random_signs)
    for _ in range(n_passes):
        # Downweight frequent words: they carry little information and would otherwise make all text vectors similar.
        weighted = transform("embedding", lambda x: x / sqrt("n_occurrences"))
        embeddings = materialise(
            vectors.select(col("lemma").alias("token"), weighted.alias("embedding")),
            "word-vectors",
        )
        vectoriser = vectoriser_for(
            TextModel(dictionary.stop_words, dictionary.lemma_forms, embeddings)
        )
        vectors = (
            explode_lemmas(vectoriser.vectorise(texts), dictionary)
            .groupBy("lemma")
            .agg(
                count("*").alias("n_occurrences"),
                vector_mean("features", dimensions).alias("embedding"),
            )
            .filter(col("n_occurrences") >= min_count)
            .withColumn("embedding", normalise("embedding"))
        )
    return vectors
