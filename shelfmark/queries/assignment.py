"""Category assignment for unlabelled products, and queues for the cases that need manual review."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.split import Split, select_queries
from shelfmark.plans import assignment, review
from shelfmark.plans.master import publish_product_master
from shelfmark.plans.serving import Matcher
from shelfmark.queries.inputs import (
    assignment_inputs,
    read_model,
    read_products,
    read_vectoriser,
    threshold,
)
from shelfmark.settings import preset
from shelfmark.sources.scratch import materialise, scratch_folder
from shelfmark.sources.stores import FolderStore
from shelfmark.taxonomy import DESC_TYPES, MCH, PATH, SDM

N_NEIGHBOURS = 5


def best_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full mch category path of each unlabelled product's most similar labelled product."""
    return MCH.with_stored_names(
        assignment.best_categories(*assignment_inputs(spark, folder, MCH), levels=PATH)
    )


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the recategorised catalogue: one row per product, with both taxonomy paths and the origin of each."""
    store = FolderStore(spark, folder)
    configs = (preset("mch"), preset("sdm", threshold=threshold(spark)))
    mch, sdm = (
        Matcher(read_model(spark, folder, config.embed_type), config, store)
        for config in configs
    )
    return publish_product_master(
        mch, sdm, FolderStore(spark, scratch_folder(spark, "master"))
    )


def assignment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return every unlabelled sdm product with its assigned leaf, or the reason it is unassigned."""
    return SDM.with_stored_names(
        assignment.assignment_status(
            *assignment_inputs(spark, folder, SDM), threshold(spark)
        )
    )


def spread_by_description(spark: SparkSession, folder: str) -> DataFrame:
    """Score one product per till description, as an mch run does, and propagate its best leaf to the others."""
    unlabelled, categorised, vectoriser = assignment_inputs(spark, folder, MCH)
    queries = materialise(
        select_queries(unlabelled, Split(categorised).train), "queries"
    )
    return MCH.with_stored_names(
        assignment.propagate_by_description(
            unlabelled, queries, categorised, vectoriser
        )
    )


def top_k_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar labelled sdm products for each unlabelled product."""
    return SDM.with_stored_names(
        assignment.nearest_products(
            *assignment_inputs(spark, folder, SDM), N_NEIGHBOURS
        )
    )


def neighbour_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Assign an mch leaf by majority vote of the five nearest neighbours, to tolerate a mislabelled neighbour."""
    neighbours = assignment.nearest_products(
        *assignment_inputs(spark, folder, MCH), N_NEIGHBOURS
    )
    return MCH.with_stored_names(assignment.majority_vote(neighbours))


def fallback_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign an sdm leaf by short description, falling back to long description and then block to maximise coverage."""
    products_by_desc_type = {
        desc_type: read_products(spark, folder, SDM, desc_type)
        for desc_type in DESC_TYPES
    }
    assignments = assignment.assign_with_fallbacks(
        products_by_desc_type, read_vectoriser(spark, folder), threshold(spark)
    )
    return SDM.with_stored_names(assignments)


def parent_block_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find sdm matches that meet the threshold in sibling blocks, for products with none in their own block."""
    unlabelled, categorised, vectoriser = assignment_inputs(spark, folder, SDM)
    parents = assignment.most_common_parents(read_products(spark, folder, MCH).labelled)
    matches = assignment.match_in_sibling_blocks(
        unlabelled, categorised, parents, vectoriser, threshold(spark)
    )
    return SDM.with_stored_names(matches)


def assignment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the products that would be assigned to each sdm category, with subtotals and a grand total."""
    assigned = assignment.best_categories(
        *assignment_inputs(spark, folder, SDM), threshold(spark), levels=PATH
    )
    return SDM.with_stored_names(assignment.rollup(assigned))


def category_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three mch leaves per product for a category manager to choose from."""
    return MCH.with_stored_names(
        review.category_shortlist(
            *assignment_inputs(spark, folder, MCH), threshold(spark)
        )
    )


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that would be auto-assigned an sdm leaf although a second leaf scores almost as high."""
    return review.find_ambiguous_matches(
        *assignment_inputs(spark, folder, SDM), threshold(spark)
    )


def match_explanation(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much each word in a product's description contributes to its best mch match score."""
    return review.explain_matches(*assignment_inputs(spark, folder, MCH))


def review_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the products without an mch match into groups that can be labelled together."""
    return review.unmatched_groups(
        *assignment_inputs(spark, folder, MCH), threshold(spark)
    )
