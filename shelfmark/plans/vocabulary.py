"""Catalogue vocabulary analysis: out-of-vocabulary (OOV) lemmas, abbreviation expansion and category keywords."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    ln,
    substring,
    trunc,
    when,
    zeroifnull,
)

from shelfmark.functions.scores import grade
from shelfmark.functions.text import is_subsequence
from shelfmark.operators.grouping import (
    rebalance_for_parallelism,
    first_per,
    lookup_join,
    top_k_per_group,
    union_all,
)
from shelfmark.operators.lemmas import (
    lemma_counts,
    explode_lemmas,
    explode_lemma_embeddings,
    text_id,
)
from shelfmark.sources.scratch import materialise
from shelfmark.sources.text_model import Dictionary, TextModel


def vocabulary_gaps(
    labelled: DataFrame, unlabelled: DataFrame, model: TextModel
) -> DataFrame:
    """Return the lemmas that have no pretrained vector, with their occurrence and product counts."""
    texts = union_all(
        df.select("scan_cd", "text", lit(is_unlabelled).alias("is_unlabelled"))
        for df, is_unlabelled in ((labelled, False), (unlabelled, True))
    )
    return (
        explode_lemma_embeddings(rebalance_for_parallelism(texts), model, "left_anti")
        .groupBy("lemma", "scan_cd")
        .agg(count("*").alias("n"), bool_or("is_unlabelled").alias("is_unlabelled"))
        .groupBy("lemma")
        .agg(
            F.sum("n").alias("n_occurrences"),
            count("*").alias("n_products"),
            count_if("is_unlabelled").alias("n_unlabelled"),
        )
    )


def vocabulary_drift(df: DataFrame, model: TextModel) -> DataFrame:
    """Return the word count, OOV rate and number of first-seen OOV lemmas per ``month``.

    A rising OOV rate means the text model is going stale as the product range changes. Undated rows are excluded.
    """
    dated_texts = df.select(
        trunc(col("updated_at").cast("date"), "month").alias("month"), "text"
    ).dropna()
    vocabulary = model.word_vectors.select(
        col("token").alias("lemma"), lit(True).alias("is_known")
    )
    usage = lookup_join(
        lemma_counts(rebalance_for_parallelism(dated_texts), model),
        vocabulary,
        ["lemma"],
        "left",
    )
    new_oov = (
        usage.filter("is_known IS NULL")
        .groupBy(col("lemma").alias("debut"))
        .agg(F.min("month").alias("month"))
    )
    n_oov = zeroifnull(F.sum(when(isnull("is_known"), col("n_occurrences"))))
    return (
        union_all([usage, new_oov])
        .groupBy("month")
        .agg(
            F.sum("n_occurrences").alias("n_words"),
            (n_oov / F.sum("n_occurrences")).alias("unknown_share"),
            count("debut").alias("n_new_gaps"),
        )
    )


def category_keywords(
    categorised: DataFrame, dictionary: Dictionary, top_k: int = 5
) -> DataFrame:
    """Return each leaf's top lemmas by TF-IDF: those used by many of its products and by few other leaves."""
    texts = categorised.select("leaf", "scan_cd", "text")
    lemmas = explode_lemmas(rebalance_for_parallelism(texts), dictionary)
    usage = lemmas.groupBy("leaf", "lemma").agg(
        count_distinct("scan_cd").alias("n_products")
    )
    usage = materialise(usage, "lemma-usage")
    doc_freq = usage.groupBy("lemma").agg(count("*").alias("leaves_using"))
    leaf_sizes = texts.groupBy("leaf").agg(count_distinct("scan_cd").alias("leaf_size"))
    n_leaves = texts.agg(count_distinct("leaf")).scalar()
    weighted = lookup_join(
        lookup_join(usage, doc_freq, ["lemma"]), leaf_sizes, ["leaf"]
    ).withColumn(
        "weight",
        col("n_products") / col("leaf_size") * ln(n_leaves / col("leaves_using")),
    )
    keywords = top_k_per_group(
        weighted, ["leaf"], [grade("weight").desc(), "lemma"], top_k, "keyword_rank"
    )
    return keywords.select("leaf", "keyword_rank", "lemma", "n_products", "weight")


def abbreviations(
    labelled: DataFrame, model: TextModel, min_products: int = 2
) -> DataFrame:
    """Infer expansions for OOV words from products that also have an unabbreviated description.

    For each OOV word in a row's till description or supplier text, the candidates are the in-vocabulary words in its
    main description that share its first letter and contain it as a subsequence. Keep the one seen in most products.
    """
    df = rebalance_for_parallelism(labelled).select(
        "scan_cd", "text", "scan_desc", "test_text", text_id()
    )
    join_keys = ["scan_cd", "text_id", "initial"]

    def extract_lemmas(texts: DataFrame, how: str, output_col: str) -> DataFrame:
        lemmas = explode_lemma_embeddings(texts, model, how).withColumn(
            "initial", substring("lemma", 1, 1)
        )
        return lemmas.select(*join_keys, col("lemma").alias(output_col)).distinct()

    abbreviated_texts = df.select(
        "scan_cd", "text_id", concat_ws(" ", "scan_desc", "test_text").alias("text")
    )
    short_forms = extract_lemmas(abbreviated_texts, "left_anti", "short_form")
    expansions = extract_lemmas(
        df.select("scan_cd", "text_id", "text"), "left_semi", "expansion"
    )
    candidates = (
        lookup_join(short_forms, expansions, join_keys)
        .filter(is_subsequence("short_form", "expansion"))
        .groupBy("short_form", "expansion")
        .agg(count_distinct("scan_cd").alias("n_products"))
        .filter(col("n_products") >= min_products)
    )
    return first_per(candidates, ["short_form"], [desc("n_products"), "expansion"])


def with_abbreviations(model: TextModel, learned: DataFrame) -> TextModel:
    """Return the model with ``learned`` :func:`abbreviations` added as word forms. Existing entries take precedence."""
    forms = (
        learned.select("short_form", "expansion")
        .toDF("form", "lemma")
        .join(model.lemma_forms, "form", "left_anti")
    )
    return replace(
        model,
        lemma_forms=model.lemma_forms.unionByName(materialise(forms, "abbreviations")),
    )
