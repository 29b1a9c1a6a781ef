"""Queries that tokenise, lemmatise and vectorise descriptions, and report on the catalogue's vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.centres import centroids
from shelfmark.operators.grouping import union_all
from shelfmark.operators.lemmas import (
    explode_lemmas,
    explode_lemma_embeddings,
    explode_tokens,
)
from shelfmark.operators.network import NetworkVectoriser, distribute_onnx_model
from shelfmark.operators.split import use_supplier_text
from shelfmark.plans import vocabulary
from shelfmark.queries.inputs import (
    OPTIONS,
    option,
    read_dictionary,
    read_model,
    read_products,
    read_vectoriser,
)
from shelfmark.taxonomy import MCH, SDM, TAXONOMIES, Taxonomy


def description_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token and its position in the unlabelled mch products' full descriptions."""
    return explode_tokens(_read_unlabelled_texts(spark, folder, MCH, "full"))


def description_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens and lemmas of the labelled mch products' partial descriptions, excluding stop words."""
    texts_df = read_products(spark, folder, MCH).labelled.select("scan_cd", "text")
    return explode_lemmas(texts_df, read_dictionary(spark, folder))


def token_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pretrained vector of each in-vocabulary word in the unlabelled mch products' partial descriptions."""
    embeddings_df = explode_lemma_embeddings(
        _read_unlabelled_texts(spark, folder, MCH), read_model(spark, folder)
    )
    return embeddings_df.select("scan_cd", "pos", "lemma", "embedding")


def product_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the L2-normalised mean word vectors of the unlabelled sdm products' partial descriptions."""
    texts_df = _read_unlabelled_texts(spark, folder, SDM).distinct()
    return SDM.with_stored_names(read_vectoriser(spark, folder).vectorise(texts_df))


def full_text_vectors_l1(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and L1-normalised mean word vectors of the unlabelled mch products' full descriptions."""
    texts_df = _read_unlabelled_texts(spark, folder, MCH, "full").distinct()
    vectors_df = read_vectoriser(spark, folder, norm_p=1).vectorise(
        texts_df, ["n_found", "pooled", "features"]
    )
    return MCH.with_stored_names(vectors_df, "full")


def recurrent_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the unlabelled sdm products' partial descriptions with the order-sensitive recurrent encoder."""
    texts_df = _read_unlabelled_texts(spark, folder, SDM).distinct()
    return SDM.with_stored_names(
        read_vectoriser(spark, folder, "elmo").vectorise(texts_df)
    )


def attention_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the unlabelled mch products' full descriptions with the attention encoder.

    This encoder also handles out-of-vocabulary words.
    """
    texts_df = _read_unlabelled_texts(spark, folder, MCH, "full").distinct()
    return MCH.with_stored_names(
        read_vectoriser(spark, folder, "bert").vectorise(texts_df), "full"
    )


def pretrained_network_vectors(
    spark: SparkSession, folder: str, network: str | None = None
) -> DataFrame:
    """Embed all partial descriptions in an sdm run, including supplier text, with a user-provided ONNX model."""
    network = network or option(spark, "network")
    if not network:
        raise ValueError(
            f"name the folder of a network with --network or in {OPTIONS['network']}"
        )
    products = read_products(spark, folder, SDM)
    texts_df = union_all(
        [products.labelled, use_supplier_text(products.labelled), products.unlabelled]
    )
    vectoriser = NetworkVectoriser(
        read_dictionary(spark, folder), distribute_onnx_model(spark, network)
    )
    return SDM.with_stored_names(
        vectoriser.vectorise(texts_df.select("scan_cd", "text").distinct())
    )


def leaf_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the centroid and cohesion of each sdm leaf's product vectors."""
    return SDM.with_stored_names(
        centroids(
            read_products(spark, folder, SDM).filed, read_vectoriser(spark, folder)
        )
    )


def vocabulary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-vocabulary words in all partial descriptions. These have no vector, so matching skips them."""
    tables = [read_products(spark, folder, taxonomy) for taxonomy in TAXONOMIES]
    labelled_df = union_all(t.labelled for t in tables)
    unlabelled_df = union_all(t.unlabelled for t in tables)
    return vocabulary.vocabulary_gaps(
        labelled_df, unlabelled_df, read_model(spark, folder)
    )


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly out-of-vocabulary rate of the unlabelled sdm products' descriptions."""
    return vocabulary.vocabulary_drift(
        read_products(spark, folder, SDM).unlabelled, read_model(spark, folder)
    )


def category_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most distinctive keywords in the full descriptions of each mch leaf."""
    labelled_df = read_products(spark, folder, MCH, "full").filed
    return MCH.with_stored_names(
        vocabulary.category_keywords(labelled_df, read_dictionary(spark, folder))
    )


def abbreviation_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Map abbreviations and misspellings to their most likely expansions, for use as new ``lemma_forms`` rows."""
    labelled_df = union_all(
        read_products(spark, folder, taxonomy).labelled for taxonomy in TAXONOMIES
    )
    return vocabulary.abbreviations(labelled_df, read_model(spark, folder))


def _read_unlabelled_texts(
    spark: SparkSession, folder: str, taxonomy: Taxonomy, desc_type: str = "partial"
) -> DataFrame:
    return read_products(spark, folder, taxonomy, desc_type).unlabelled.select(
        "scan_cd", "text"
    )
