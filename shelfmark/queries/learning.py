"""Queries that train and apply models on the product tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfmark.functions.scores import SCORE_COLUMN
from shelfmark.learning.clusters import cluster_products
from shelfmark.learning.fine_tuning import fine_tune
from shelfmark.learning.naive_bayes import predict_departments, predict_leaves
from shelfmark.learning.nearest_centre import find_nearest_centroids
from shelfmark.learning.neighbourhood import rerank, match_with_confidence
from shelfmark.learning.projection import Projection
from shelfmark.learning.self_training import self_train
from shelfmark.learning.tfidf import MIN_OVERLAP_SCORE, fit_tfidf
from shelfmark.learning.word_vectors import train_word_vectors
from shelfmark.operators.grouping import union_all
from shelfmark.operators.split import Split
from shelfmark.operators.vectorise import vectoriser_for
from shelfmark.plans.assignment import best_categories, unmatched_rows
from shelfmark.plans.experiments import compare_vectorisers
from shelfmark.plans.holdout import with_label_names
from shelfmark.plans.vocabulary import abbreviations, with_abbreviations
from shelfmark.queries.inputs import (
    assignment_inputs,
    holdout_inputs,
    model_outputs,
    read_dictionary,
    read_products,
    read_vectoriser,
    refresh_date,
    threshold,
)
from shelfmark.settings import preset
from shelfmark.sources.text_model import TextModel
from shelfmark.taxonomy import MCH, SDM


def tfidf_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unlabelled product's best mch match by TF-IDF similarity. Requires no pretrained vectors."""
    products = read_products(spark, folder, MCH)
    tfidf = fit_tfidf(products.filed, read_dictionary(spark, folder))
    return MCH.with_stored_names(
        best_categories(products.unlabelled, products.filed, tfidf, MIN_OVERLAP_SCORE)
    )


def centroid_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each unlabelled product to the sdm leaf with the nearest centroid in its block."""
    return SDM.with_stored_names(
        find_nearest_centroids(*assignment_inputs(spark, folder, SDM))
    )


def naive_bayes_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each unlabelled description's mch leaf using naive Bayes on the word frequencies in its block."""
    products = read_products(spark, folder, MCH)
    dictionary = read_dictionary(spark, folder)
    return MCH.with_stored_names(
        predict_leaves(products.unlabelled, products.filed, dictionary)
    )


def self_training(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively propagate mch leaf labels from labelled products to similar unlabelled products."""
    return MCH.with_stored_names(
        self_train(*assignment_inputs(spark, folder, MCH), threshold(spark))
    )


def department_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the sdm department of each held-out description from its text alone."""
    split = Split(read_products(spark, folder, SDM).labelled)
    predictions_df = predict_departments(
        split.test, split.train, read_dictionary(spark, folder)
    )
    return SDM.with_stored_names(predictions_df.withColumnRenamed("text", "test_text"))


def match_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each held-out sdm product's best match and the predicted probability that it is correct."""
    split, vectoriser = holdout_inputs(spark, folder, SDM)
    matches_df = match_with_confidence(split.test, split.train, vectoriser)
    return with_label_names(
        matches_df.select(
            "scan_cd", "leaf", "leaf_matched", SCORE_COLUMN, "confidence"
        ),
        SDM,
    )


def candidate_reranker(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank each held-out sdm product's ten nearest candidates with a trained model and return the top one."""
    split, vectoriser = holdout_inputs(spark, folder, SDM)
    reranked_df = rerank(split.test.drop("leaf"), split.train, vectoriser)
    return with_label_names(
        reranked_df.select("scan_cd", "scan_cd_matched", "leaf_matched"), SDM
    )


def catalogue_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Train word vectors on the full descriptions of all sdm products."""
    products = read_products(spark, folder, SDM, "full")
    return train_word_vectors(
        union_all([products.labelled, products.unlabelled]),
        read_dictionary(spark, folder),
    )


def unmatched_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group products with no sdm match into 50 clusters to identify gaps in label coverage."""
    unlabelled_df, labelled_df, vectoriser = assignment_inputs(spark, folder, SDM)
    clusters_df = cluster_products(
        unmatched_rows(unlabelled_df, labelled_df, vectoriser, threshold(spark)),
        vectoriser,
    )
    return SDM.with_stored_names(clusters_df)


def vector_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project unlabelled mch product vectors onto the top 16 principal components of the labelled vectors.

    Returns no rows if there are too few labelled vectors to fit the projection.
    """
    products = read_products(spark, folder, MCH)
    vectoriser = read_vectoriser(spark, folder)
    labelled_df, unlabelled_df = (
        vectoriser.vectorise(df.select("scan_cd", "text").distinct())
        for df in (products.labelled, products.unlabelled)
    )
    projection = Projection.fit(labelled_df, vectoriser.dimensions)
    return MCH.with_stored_names(
        projection.apply(unlabelled_df).filter(lit(projection.is_determined))
    )


def encoder_fine_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Fine-tune the recurrent encoder on the sdm training set and compare it with the pretrained encoder.

    The fine-tuned model is saved to the location given in the ``model_path`` column.
    """
    split, pretrained = holdout_inputs(spark, folder, SDM, "elmo")
    path = model_outputs(spark).model_path(
        preset("sdm", refresh_date=refresh_date(spark)), "tuned_model"
    )
    fine_tune(split.train, pretrained).save(path)
    encoders = {
        "pretrained": pretrained,
        "fine_tuned": vectoriser_for(TextModel.load(spark, path)),
    }
    return compare_vectorisers(split, encoders).withColumn(
        "model_path", when(col("model") == "fine_tuned", path)
    )


def abbreviation_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sdm hold-out metrics at the threshold with and without abbreviations learned from the training set."""
    split, pretrained = holdout_inputs(spark, folder, SDM)
    extended = vectoriser_for(
        with_abbreviations(
            pretrained.model, abbreviations(split.train, pretrained.model)
        )
    )
    return compare_vectorisers(
        split, {"pretrained": pretrained, "extended": extended}, threshold(spark)
    )
