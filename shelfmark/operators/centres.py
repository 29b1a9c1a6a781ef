"""Compute category centroids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shelfmark.functions.vectors import norm, normalise, vector_mean
from shelfmark.operators.vectorise import ModelVectoriser


def centroids(
    labelled: DataFrame, vectoriser: ModelVectoriser, by: Sequence[str] = ("leaf",)
) -> DataFrame:
    """Compute each group's ``n_vectors``, ``centroid`` and ``cohesion`` (centroid norm, 1 if all vectors are equal).

    A product counts once per distinct text, so that repeated deliveries don't bias the mean.
    """
    vectors = vectoriser.vectorise(
        labelled.select(*by, "scan_cd", "text").dropna(subset=list(by)).distinct()
    )
    means = vectors.groupBy(*by).agg(
        count("*").alias("n_vectors"),
        vector_mean("features", vectoriser.dimensions).alias("centroid"),
    )
    return means.withColumn("cohesion", norm("centroid"))


def centres(
    labelled: DataFrame, vectoriser: ModelVectoriser, by: Sequence[str] = ("leaf",)
) -> DataFrame:
    """Return each group's unit-length centroid as ``features``, so that it can be matched like a product."""
    return centroids(labelled, vectoriser, by).select(
        *by, normalise("centroid").alias("features")
    )
