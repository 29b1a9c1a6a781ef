"""Cluster bootstrap that avoids materialising the resamples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, lit, pmod, sort_array, struct

SHARDS = 32


def bootstrap_shares(clusters: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Draw ``n_resamples`` full-size samples of the clusters with replacement and return each one's pooled ``share``.

    ``clusters`` has one row per cluster with ``n_trials`` and ``n_hits``. Clusters with equal counts are
    interchangeable, so a resample is one multinomial draw over the distinct count pairs. Sampling is exact and has two
    stages: first across a fixed number of shards, then across the count pairs within each shard.
    """
    histogram = clusters.groupBy("n_trials", "n_hits").agg(
        count("*").alias("n_clusters")
    )
    histogram = histogram.withColumn(
        "shard", pmod(F.hash("n_trials", "n_hits"), lit(SHARDS))
    )
    shard_sizes = (
        histogram.groupBy("shard")
        .agg(F.sum("n_clusters").alias("size"))
        .agg(sort_array(collect_list(struct("shard", "size"))))
    )

    def resample_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_trials", "ascending"), ("n_hits", "ascending")])
        shard = table["shard"][0].as_py()
        sizes = {
            entry["shard"]: entry["size"] for entry in table["shard_sizes"][0].as_py()
        }
        total_clusters = sum(sizes.values())
        # Every shard recomputes the first stage with the same seed, so they all get the same allocation of draws.
        draws_per_shard = np.random.default_rng(seed).multinomial(
            total_clusters, np.array([*sizes.values()]) / total_clusters, n_resamples
        )
        n_draws = draws_per_shard[:, list(sizes).index(shard)]
        probabilities = table["n_clusters"].to_numpy() / sizes[shard]
        sample_counts = np.random.default_rng([seed, shard + 1]).multinomial(
            n_draws, probabilities
        )
        totals = {
            name: sample_counts @ table[name].to_numpy()
            for name in ("n_trials", "n_hits")
        }
        return pa.table({"resample": np.arange(n_resamples), **totals})

    return (
        histogram.withColumn("shard_sizes", shard_sizes.scalar())
        .groupBy("shard")
        .applyInArrow(resample_shard, "resample long, n_trials long, n_hits long")
        .groupBy("resample")
        .agg((F.sum("n_hits") / F.sum("n_trials")).alias("share"))
    )
