"""Approximate searches and statistics for cases where the exact result is too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.quantiles import pair_score_quantiles
from shelfmark.plans import approximate, audit
from shelfmark.queries.inputs import assignment_inputs, read_products, threshold
from shelfmark.taxonomy import MCH, SDM


def approx_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return an sdm match, almost always the best, for every product that has one, scoring only a subset of pairs."""
    return SDM.with_stored_names(
        approximate.approx_best_categories(*assignment_inputs(spark, folder, SDM))
    )


def approx_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return nearly all distinct sdm candidates that meet the threshold, scoring only a subset of pairs."""
    candidates = approximate.approx_candidate_pairs(
        *assignment_inputs(spark, folder, SDM), threshold(spark)
    )
    return SDM.with_stored_names(candidates)


def approx_unblocked_match(spark: SparkSession, folder: str) -> DataFrame:
    """Search the whole sdm catalogue to match the products that a run drops because they have no usable block."""
    return SDM.with_stored_names(
        approximate.match_orphans(*assignment_inputs(spark, folder, SDM))
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of all mch pair scores per root category, to help choose a threshold."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return MCH.with_stored_names(
        pair_score_quantiles(*assignment_inputs(spark, folder, MCH), "root", quantiles)
    )


def approx_backlog_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of products and till descriptions without an sdm category, per block and in total."""
    return SDM.with_stored_names(
        audit.estimate_backlog(read_products(spark, folder, SDM).unlabelled)
    )
