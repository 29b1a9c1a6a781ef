"""Import text model tables from the standard plain-text formats for pretrained resources."""

import datetime

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    explode,
    get,
    lit,
    lower,
    regexp_substr,
    size,
    split,
    struct,
    when,
)

from shelfmark.functions.text import tokens
from shelfmark.settings import is_iso_date
from shelfmark.sources.scratch import materialise, scratch_scope
from shelfmark.sources.stores import FolderStore
from shelfmark.sources.text_model import SCHEMAS, TextModel

# Line patterns: a form/lemma pair, and a vector file's optional header (vocabulary size and dimension).
FORM_AND_LEMMA = r"^\S+\t\S+$"
VECTOR_HEADER = r"^\d+\s+\d+$"


def import_model(
    spark: SparkSession,
    output: str,
    *,
    vectors: str,
    lemmas: str | None = None,
    stop_words: str | None = None,
    language: str = "english",
    refresh_date: str | None = None,
) -> str:
    """Save a case-insensitive static word vector model to a date partition under ``output`` and return its path.

    Without ``lemmas``, each word is its own lemma. Without ``stop_words``, Spark's default list for ``language`` is
    used. An existing model for the same date (today by default) is overwritten only after the vectors pass validation.
    """
    model_date = refresh_date or datetime.date.today().isoformat()
    if not is_iso_date(model_date):
        raise ValueError(
            f"refresh_date must be a date written as YYYY-MM-DD, not {model_date!r}"
        )
    model_dir = f"{output}/refresh_date={model_date}"
    stop_words_df = (
        read_stop_words(spark, stop_words)
        if stop_words
        else default_stop_words(spark, language)
    )
    lemmas_df = (
        read_lemma_list(spark, lemmas)
        if lemmas
        else spark.createDataFrame([], SCHEMAS["lemma_forms"])
    )
    with scratch_scope(spark):
        vectors_df = materialise(read_word_vectors(spark, vectors), "word-vectors")
        min_dim, max_dim = vectors_df.agg(
            F.min(size("embedding")), F.max(size("embedding"))
        ).first()
        if min_dim != max_dim:
            raise ValueError(
                f"the vectors in {vectors} have from {min_dim} to {max_dim} numbers"
            )
        TextModel(stop_words_df, lemmas_df, vectors_df).save(
            model_dir, {"imported_from": vectors}
        )
    return model_dir


def imported_entries(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return an imported model's entries, one row per ``entry_kind`` (stop, lemma or vector) and ``word``."""
    store = FolderStore(spark, model_dir)
    stop_words_df = store.read("stop_words").selectExpr("'stop' AS entry_kind", "word")
    lemmas_df = store.read("lemma_forms").selectExpr(
        "'lemma' AS entry_kind", "form AS word", "lemma"
    )
    vectors_df = store.read("word_vectors").selectExpr(
        "'vector' AS entry_kind", "token AS word", "source_word", "embedding"
    )
    return stop_words_df.unionByName(lemmas_df, allowMissingColumns=True).unionByName(
        vectors_df, allowMissingColumns=True
    )


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Build ``stop_words`` from Spark's defaults, tokenised like descriptions so that words like "don't" match."""
    defaults_df = spark.createDataFrame(
        StopWordsRemover.loadDefaultStopWords(language), "string"
    )
    return defaults_df.select(explode(tokens("value")).alias("word")).distinct()


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read ``stop_words`` from a file with one word per line, lowercased and deduplicated."""
    return _read_lines(spark, path).select(lower("line").alias("word")).distinct()


def read_lemma_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ``lemma_forms`` from a text file, keeping the lexicographically smallest lemma for duplicate forms.

    Two line formats are supported: a tab-separated form and lemma (read as is) and ``dry -> dried dries`` (lowercased).
    """
    is_pair = col("line").rlike(FORM_AND_LEMMA)
    pair = split("line", "\t")
    sides = split(lower("line"), "->")
    forms = when(is_pair, F.slice(pair, 1, 1)).otherwise(
        split(get(sides, 1), r"[\s,]+")
    )
    lemma = when(is_pair, get(pair, 1)).otherwise(regexp_substr(sides[0], lit(r"\S+")))
    pairs_df = _read_lines(spark, path).select(
        explode(forms).alias("form"), lemma.alias("lemma")
    )
    return (
        pairs_df.filter("form <> '' AND lemma IS NOT NULL")
        .groupBy("form")
        .agg(F.min("lemma").alias("lemma"))
    )


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word_vectors`` from the GloVe, word2vec or fastText text format: one word and its vector per line.

    Words are lowercased, with the original casing kept in ``source_word``. Case variants are deduplicated regardless
    of line order, preferring the lowercase variant, then the lexicographically smallest. The header is skipped, as
    are multi-word phrases, which can never match a token.
    """
    fields = split("line", r"\s+", 2)
    lines_df = _read_lines(spark, path).filter(~col("line").rlike(VECTOR_HEADER))
    entries_df = lines_df.select(
        fields[0].alias("source_word"), get(fields, 1).alias("numbers")
    )
    words_df = entries_df.filter(
        regexp_substr("numbers", lit(r"\S+")).try_cast("float").isNotNull()
    )
    preferred = F.min(
        struct(col("source_word") != lower("source_word"), "source_word", "numbers")
    )
    return words_df.groupBy(lower("source_word").alias("token")).agg(
        split(preferred["numbers"], r"\s+").cast("array<float>").alias("embedding"),
        preferred["source_word"].alias("source_word"),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read trimmed, non-blank lines into a ``line`` column."""
    return (
        spark.read.text(path)
        .select(btrim("value", lit(" \t")).alias("line"))
        .filter("line <> ''")
    )
