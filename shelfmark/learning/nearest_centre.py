"""Nearest-centroid classification, which needs one comparison per leaf instead of one per labelled product."""

from pyspark.sql import DataFrame

from shelfmark.operators.centres import centres
from shelfmark.operators.match import best_matches
from shelfmark.operators.vector_sources import TextToVectorSource
from shelfmark.operators.vectorise import ModelVectoriser
from shelfmark.sources.scratch import materialise


def find_nearest_centroids(
    unlabelled_df: DataFrame, labelled_df: DataFrame, vectoriser: ModelVectoriser
) -> DataFrame:
    """Return the ``leaf`` and similarity score of the nearest centroid within each product's block."""
    centroids_df = materialise(
        centres(labelled_df, vectoriser, by=["block", "leaf"]), "leaf-centres"
    )
    matches_df = best_matches(
        unlabelled_df.select("scan_cd", "block", "text"),
        centroids_df,
        TextToVectorSource(vectoriser),
    )
    return matches_df.withColumnRenamed("leaf_matched", "leaf")
