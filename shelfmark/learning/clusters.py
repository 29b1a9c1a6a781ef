"""K-means clustering of products by their text embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from shelfmark.functions.draws import SEED
from shelfmark.functions.vectors import distance, vector_mean
from shelfmark.operators.vectorise import ModelVectoriser
from shelfmark.sources.scratch import materialise


def cluster_products(
    df: DataFrame, vectoriser: ModelVectoriser, k: int = 50, seed: int = SEED
) -> DataFrame:
    """Run k-means on the distinct ``scan_cd, text`` pairs that have a vector.

    Return each pair with its ``cluster_id`` and its ``distance`` to the cluster centroid.
    """
    vectors_df = materialise(
        vectoriser.vectorise(df.select("scan_cd", "text").distinct()), "cluster-points"
    )
    if vectors_df.isEmpty():
        clustered_df = vectors_df.withColumn("cluster_id", lit(0))
    else:
        vectors_df = vectors_df.withColumn("input", array_to_vector("features"))
        k_means = KMeans(
            featuresCol="input", predictionCol="cluster_id", k=k, seed=seed, tol=0.01
        )
        clustered_df = k_means.fit(vectors_df).transform(vectors_df)
    # The fitted centroids lag the final assignment by one iteration, so recompute them. Only k rows are broadcast.
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        vector_mean("features", vectoriser.dimensions).alias("mean")
    )
    return clustered_df.join(broadcast(centroids_df), "cluster_id").select(
        "scan_cd", "text", "cluster_id", distance("features", "mean").alias("distance")
    )
