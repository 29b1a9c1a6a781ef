"""Match streaming rows against a static table.

The static side is bucketed by block, so each micro-batch reads only the buckets for the blocks it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from shelfmark.functions.scores import SCORE_COLUMN, grade, meets_threshold
from shelfmark.operators.grouping import semi_join, union_all
from shelfmark.operators.match import best_matches
from shelfmark.operators.vector_sources import Vectoriser
from shelfmark.plans.assignment import best_categories
from shelfmark.plans.refresh import candidate_pairs
from shelfmark.sources.buckets import Buckets
from shelfmark.sources.scratch import materialise
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming.arrivals import for_each_batch
from shelfmark.taxonomy import Taxonomy


def append_candidates(
    unlabelled_df: DataFrame,
    catalogue: Buckets,
    vectoriser: Vectoriser,
    threshold: float | None,
    taxonomy: Taxonomy,
    output_dir: str,
) -> DataStreamWriter:
    """Append candidate matches for incoming unlabelled rows to ``output_dir``, partitioned by ``batch``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pairs_df = candidate_pairs(
            batch_df, catalogue.rows_for(batch_df), vectoriser, threshold
        )
        taxonomy.with_stored_names(pairs_df).write.parquet(
            f"{output_dir}/batch={batch_id}", mode="overwrite"
        )

    return for_each_batch(unlabelled_df.drop("updated_at"), process_batch, output_dir)


def upsert_best_matches(
    labelled_df: DataFrame,
    unlabelled: Buckets,
    vectoriser: Vectoriser,
    taxonomy: Taxonomy,
    table: VersionedTable,
) -> DataStreamWriter:
    """Upsert each unlabelled product's best match so far into ``table`` (key ``scan_cd``) as labelled rows arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = best_categories(unlabelled.rows_for(batch_df), batch_df, vectoriser)
        new_df = taxonomy.with_stored_names(new_df)
        stored_df = table.read()
        table.upsert(
            (
                new_df
                if stored_df is None
                else _filter_improved_matches(new_df, stored_df, taxonomy)
            ),
            batch_id,
        )

    categorised_df = labelled_df.select("scan_cd", "leaf", "block", "text").dropna(
        subset=["leaf"]
    )
    return for_each_batch(categorised_df, process_batch, table.path)


def track_daily_coverage(
    unlabelled_df: DataFrame,
    catalogue: Buckets,
    vectoriser: Vectoriser,
    threshold: float,
    table: VersionedTable,
) -> DataStreamWriter:
    """Upsert daily counts of all rows, matched rows and covered rows into ``table`` (key ``update_day``).

    A row is covered if its best match meets ``threshold``. Falling coverage indicates that new products are drifting
    away from the labelled catalogue.
    """
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_rows", "n_paired", "n_covered", "score_sum")
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        group_cols = ["update_day", "block", "text"]
        text_counts_df = batch_df.groupBy(*group_cols).agg(count("*").alias("n_rows"))
        catalogue_df = catalogue.rows_for(batch_df).select("scan_cd", "block", "text")
        matched_df = best_matches(
            text_counts_df, catalogue_df, vectoriser, per=group_cols
        ).select(
            "update_day",
            col("n_rows").alias("n_paired"),
            when(meets_threshold(threshold), col("n_rows")).alias("n_covered"),
            (col("n_rows") * col(SCORE_COLUMN)).alias("score_sum"),
        )
        stored_df = table.read()
        previous_totals = (
            []
            if stored_df is None
            else [semi_join(stored_df, batch_df, ["update_day"])]
        )
        daily_df = (
            union_all([text_counts_df, matched_df, *previous_totals])
            .groupBy("update_day")
            .agg(*sum_exprs)
        )
        table.upsert(
            daily_df.withColumn("mean_best_score", try_divide("score_sum", "n_paired")),
            batch_id,
        )

    dated_df = unlabelled_df.select(
        col("updated_at").cast("date").alias("update_day"), "block", "text"
    )
    return for_each_batch(
        dated_df.dropna(subset=["update_day"]), process_batch, table.path
    )


def _filter_improved_matches(
    new_df: DataFrame, stored_df: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Return the new matches that outrank the stored match, or whose product has none yet.

    Only the stored rows for products in ``new_df`` are compared.
    """
    new_df = materialise(new_df, "offers")
    sort_key = struct(-grade(), "scan_cd_matched", taxonomy.leaf)
    current_best_df = semi_join(stored_df, new_df, ["scan_cd"]).select(
        "scan_cd", sort_key.alias("standing")
    )
    joined_df = new_df.join(current_best_df, "scan_cd", "left")
    return joined_df.filter(
        col("standing").isNull() | (sort_key < col("standing"))
    ).drop("standing")
