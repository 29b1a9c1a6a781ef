"""Workload and quality metrics for blocking (comparing products only within a block). No descriptions are scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfmark.operators.split import Split, select_queries, union_sets
from shelfmark.sources.scratch import materialise


def block_workload(split: Split, unlabelled: DataFrame) -> DataFrame:
    """Count each block's rows per dataset and the pairs a run will score, to find the blocks that dominate its cost."""
    datasets = {
        "n_labelled": split.labelled,
        "n_train": split.train,
        "n_test": split.held_out,
        "n_unlabelled": unlabelled,
        "n_queries": select_queries(unlabelled, split.train),
    }
    combined = union_sets(
        {name: df.select("block") for name, df in datasets.items()}
    ).dropna(subset=["block"])
    counts = combined.groupBy("block").agg(
        *(count_if(col("set_name") == name).alias(name) for name in datasets)
    )
    pairs = materialise(counts, "block-counts").withColumns(
        {
            "evaluation_pairs": col("n_test") * col("n_train"),
            "scoring_pairs": col("n_queries") * col("n_labelled"),
        }
    )
    return pairs.withColumn(
        "scoring_share",
        try_divide("scoring_pairs", pairs.agg(F.sum("scoring_pairs")).scalar()),
    )


def blocking_quality(split: Split) -> DataFrame:
    """Return a single row of blocking metrics for the held-out rows with a non-null leaf.

    ``n_reachable`` is the upper bound on correct matches under blocking, ``n_majority_right`` is the number of correct
    predictions from a per-block majority-class baseline, and ``pair_share`` is the fraction of all test-train pairs
    that still has to be scored.
    """
    leaf_counts = (
        split.labelled.dropna(subset=["leaf"])
        .groupBy("block", "leaf")
        .agg(
            count_if(split.is_train).alias("n_train"),
            count_if(~split.is_train).alias("n_test"),
        )
    )
    block_counts = leaf_counts.groupBy("block").agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_test").alias("n_test"),
        F.sum(when(col("n_train") > 0, col("n_test"))).alias("n_reachable"),
        min_by("n_test", struct(-col("n_train"), "leaf")).alias("n_majority_right"),
    )
    is_known = col("block").isNotNull() & (col("n_train") > 0)
    known_block_metrics = {
        "n_block_known": col("n_test"),
        "n_reachable": col("n_reachable"),
        "n_majority_right": col("n_majority_right"),
        "n_pairs": col("n_test") * col("n_train"),
    }
    totals = block_counts.agg(
        zeroifnull(F.sum("n_test")).alias("n_test"),
        *(
            zeroifnull(F.sum(when(is_known, count))).alias(name)
            for name, count in known_block_metrics.items()
        ),
        (F.sum("n_test").cast("double") * F.sum("n_train")).alias("all_pairs"),
    )
    return totals.withColumn("pair_share", try_divide("n_pairs", "all_pairs")).drop(
        "all_pairs"
    )
