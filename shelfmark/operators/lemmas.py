"""Tokenise descriptions and join the tokens to the text model's lookup tables.

The joins have no hints: Spark broadcasts a model table if it is small, and otherwise shuffles it and splits the
skewed partitions caused by frequent words.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from shelfmark.functions.text import tokens
from shelfmark.operators.grouping import lookup_join
from shelfmark.sources.text_model import Dictionary, TextModel


def text_id(text: Column | str = "text") -> Column:
    """Hash the text into a compact key, to avoid shuffling the full text with each token."""
    return unhex(sha2(text, 256)).alias("text_id")


def distinct_texts(rows: DataFrame) -> DataFrame:
    """Return distinct ``text, text_id`` rows, partitioned by ``text_id`` so that regrouping tokens needs no shuffle."""
    return rows.select("text", text_id()).dropDuplicates(["text_id"])


def apply_per_distinct_text(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply ``transform`` to the :func:`distinct_texts` and join the result back to ``rows`` on ``text_id``."""
    return lookup_join(
        rows.select("*", text_id()), transform(distinct_texts(rows)), ["text_id"], how
    ).drop("text_id")


def explode_tokens(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per ``token`` and its 0-based position ``pos``."""
    return rows.select("*", posexplode(tokens("text")).alias("pos", "token")).drop(
        "text"
    )


def with_lemma(rows: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Remove stop words and add each token's ``lemma``, falling back to the ``token`` if it is not in the dictionary."""
    stop_words = dictionary.stop_words.select(lower("word").alias("stop_word"))
    filtered_tokens = rows.join(
        stop_words, col("token") == col("stop_word"), "left_anti"
    )
    forms = dictionary.lemma_forms.withColumnRenamed("form", "token")
    return lookup_join(filtered_tokens, forms, ["token"], "left").withColumn(
        "lemma", coalesce("lemma", "token")
    )


def explode_lemmas(rows: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Replace ``text`` with one row per token, with its ``pos`` and ``lemma``. Stop words are removed."""
    return with_lemma(explode_tokens(rows), dictionary)


def lemma_counts(rows: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count each ``lemma`` in ``text`` as ``n_occurrences``, grouping by all other input columns."""
    group_cols = [column for column in rows.columns if column != "text"]
    return (
        explode_lemmas(rows, dictionary)
        .groupBy(*group_cols, "lemma")
        .agg(count("*").alias("n_occurrences"))
    )


def explode_lemma_embeddings(
    rows: DataFrame, model: TextModel, how: str = "inner"
) -> DataFrame:
    """Explode lemmas and join their pretrained ``embedding``. ``how`` controls whether unknown lemmas are kept."""
    return lookup_join(
        explode_lemmas(rows, model),
        model.word_vectors.withColumnRenamed("token", "lemma"),
        ["lemma"],
        how,
    )


def split_into_word_pieces(lemmas: DataFrame, word_pieces: DataFrame) -> DataFrame:
    """Split each distinct ``lemma`` into word pieces by greedy longest-prefix match, skipping unmatched characters.

    Returns one row per piece: ``lemma``, the piece's 1-based ``start`` position and its ``embedding``.
    """
    max_piece_length = word_pieces.agg(F.max(length("piece"))).first()[0] or 1
    substrings = (
        lemmas.select("lemma")
        .distinct()
        .withColumn("start", explode(sequence(lit(1), length("lemma"))))
        .withColumn(
            "room", least(length("lemma") - col("start") + 1, lit(max_piece_length))
        )
        .withColumn("width", explode(sequence(lit(1), "room")))
        .withColumn("piece", substring("lemma", "start", "width"))
    )
    spans = (
        substrings.join(word_pieces, "piece", "left_semi")
        .groupBy("lemma", "start")
        .agg(F.max("width").alias("width"))
        .groupBy("lemma")
        .agg(sort_array(collect_list(struct("start", "width"))).alias("spans"))
    )

    def append_if_disjoint(acc, span):
        last = element_at(acc, -1)
        return when(
            span.start >= last.start + last.width, array_append(acc, span)
        ).otherwise(acc)

    first_span = F.slice("spans", 1, 1).cast("array<struct<start: int, width: int>>")
    selected_spans = spans.select(
        "lemma", inline(aggregate("spans", first_span, append_if_disjoint))
    )
    pieces = selected_spans.withColumn("piece", substring("lemma", "start", "width"))
    return lookup_join(pieces, word_pieces, ["piece"]).select(
        "lemma", "start", "embedding"
    )
