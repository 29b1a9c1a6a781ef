"""Self-training: iteratively propagate categories from high-confidence assignments to similar products."""

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfmark.concurrency import run_in_parallel
from shelfmark.functions.scores import SCORE_COLUMN
from shelfmark.operators.grouping import anti_join, lookup_join, union_all
from shelfmark.operators.vector_sources import VectorSource
from shelfmark.plans.assignment import best_categories
from shelfmark.sources.buckets import Buckets
from shelfmark.sources.scratch import materialise, scratch_scope


def self_train(
    unlabelled_df: DataFrame,
    labelled_df: DataFrame,
    source: VectorSource,
    threshold: float,
) -> DataFrame:
    """Assign matches that meet ``threshold``, use them as pseudo-labels, and repeat until nothing new is assigned.

    ``round_no`` is the 1-based iteration number, and therefore the number of hops from a ground-truth label.
    Pending products have already failed to match all earlier labels, so each iteration compares them only with the
    latest assignments. The input is bucketed once by product and once by block; each iteration reads only the buckets
    it needs and writes its assignments.
    """
    spark = unlabelled_df.sparkSession
    products_df = unlabelled_df.select("scan_cd", "block", source.column)
    assigned_dfs: list[DataFrame] = []
    with scratch_scope(spark) as scope:
        product_buckets, block_buckets = run_in_parallel(
            spark,
            [partial(Buckets.of, products_df, key) for key in ("scan_cd", "block")],
        )
        pending_df, reference_df = products_df, labelled_df
        for round_no in itertools.count(1):
            matches_df = best_categories(
                pending_df, reference_df, source, threshold
            ).withColumn("round_no", lit(round_no))
            newly_assigned_df = materialise(
                matches_df.select(
                    "scan_cd", "leaf", "round_no", "scan_cd_matched", SCORE_COLUMN
                ),
                "assigned",
            )
            assigned_dfs.append(scope.keep(newly_assigned_df))
            if newly_assigned_df.isEmpty():
                return union_all(assigned_dfs)
            reference_df = materialise(
                lookup_join(
                    product_buckets.near(newly_assigned_df),
                    newly_assigned_df,
                    ["scan_cd"],
                ),
                "new-sources",
            )
            pending_df = anti_join(
                block_buckets.rows_for(reference_df),
                union_all(assigned_dfs),
                ["scan_cd"],
            )
