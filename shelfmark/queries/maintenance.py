"""Queries that demonstrate upserts, incremental updates and backfills by replaying the product tables' history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from shelfmark.plans.assignment import best_categories
from shelfmark.plans.maintenance import (
    AssignmentTable,
    CandidateTable,
    ProductBatch,
    backfill_log,
)
from shelfmark.queries.inputs import (
    EARLIER_REFRESH_DATE,
    assignment_inputs,
    read_products,
    read_vectoriser,
    refresh_date,
    threshold,
)
from shelfmark.settings import preset
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.products import updated_before
from shelfmark.sources.scratch import scratch_folder
from shelfmark.taxonomy import MCH, SDM

CHANGES_FROM = "2024-12-01"
QUARTER_STARTS = ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")


def assignment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the mch assignments from a mid-2024 run and then a later run, and return the resulting table."""
    unlabelled_df, labelled_df, vectoriser = assignment_inputs(spark, folder, MCH)
    assignments = AssignmentTable(spark, scratch_folder(spark, "assignments"), MCH)
    is_before_cutoff = updated_before(EARLIER_REFRESH_DATE)
    initial_df = best_categories(
        unlabelled_df.filter(is_before_cutoff),
        labelled_df.filter(is_before_cutoff),
        vectoriser,
    )
    assignments.merge(initial_df, EARLIER_REFRESH_DATE)
    assignments.merge(
        best_categories(unlabelled_df, labelled_df, vectoriser), refresh_date(spark)
    )
    return assignments.table.read()


def incremental_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sdm candidate table as of the end of November 2024, then apply later rows incrementally."""
    products = read_products(spark, folder, SDM)
    vectoriser = read_vectoriser(spark, folder)
    is_baseline = coalesce(updated_before(CHANGES_FROM), lit(True))
    baseline = ProductBatch(
        products.labelled.filter(is_baseline), products.unlabelled.filter(is_baseline)
    )
    changes = ProductBatch(
        products.labelled.filter(~is_baseline), products.unlabelled.filter(~is_baseline)
    )
    candidates = CandidateTable(
        spark, scratch_folder(spark, "candidates"), SDM, vectoriser, threshold(spark)
    )
    candidates.rebuild(baseline)
    candidates.update(baseline, changes)
    return candidates.read()


def metrics_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the mch run log for four past quarters, using the rows available at the start of each."""
    outputs = Outputs.under(spark, scratch_folder(spark, "backfill"))
    labelled_df = read_products(spark, folder, MCH).labelled
    backfill_log(
        labelled_df,
        QUARTER_STARTS,
        preset("mch"),
        read_vectoriser(spark, folder),
        outputs,
    )
    return outputs.log(MCH)
