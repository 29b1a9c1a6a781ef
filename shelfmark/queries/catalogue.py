"""Data quality and profiling queries for the product tables and both taxonomies."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.grouping import union_all
from shelfmark.operators.split import Split
from shelfmark.plans import audit, blocking, hierarchy, review
from shelfmark.queries.inputs import read_products, read_vectoriser, threshold
from shelfmark.sources.stores import FolderStore
from shelfmark.taxonomy import MCH, SDM, TAXONOMIES


def input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows and missing or unusable values in each product table. Fails if a column is missing."""
    return audit.audit_inputs(FolderStore(spark, folder), TAXONOMIES)


def block_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candidate pairs that each block contributes to an sdm run."""
    products = read_products(spark, folder, SDM)
    return SDM.with_stored_names(
        blocking.block_workload(Split(products.labelled), products.unlabelled)
    )


def ambiguous_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the till descriptions that map to more than one sdm leaf."""
    return audit.ambiguous_descriptions(read_products(spark, folder, SDM).filed)


def category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's mch leaf history as validity intervals (SCD Type 2)."""
    return MCH.with_stored_names(
        audit.category_history(read_products(spark, folder, MCH).filed)
    )


def cross_table_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products whose latest categories differ between the two labelled tables."""
    return audit.cross_table_mismatches(*_read_labelled_tables(spark, folder))


def hierarchy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categories in either taxonomy that have more than one parent."""
    return union_all(
        map(
            hierarchy.hierarchy_conflicts,
            _read_labelled_tables(spark, folder),
            TAXONOMIES,
        )
    )


def taxonomy_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map mch leaves to sdm leaves, with the count and share of products they have in common."""
    return hierarchy.build_crosswalk(
        hierarchy.leaf_pairings(*_read_labelled_tables(spark, folder))
    )


def taxonomy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of mch and sdm leaves linked by shared products."""
    return hierarchy.leaf_components(
        hierarchy.leaf_pairings(*_read_labelled_tables(spark, folder))
    )


def misfiled_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return likely mislabelled products, each with a suggested sdm leaf."""
    categorised = read_products(spark, folder, SDM).filed
    return SDM.with_stored_names(
        review.misfiled_products(
            categorised, read_vectoriser(spark, folder), threshold(spark)
        )
    )


def overlapping_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of sdm leaves that cover similar products and could be merged."""
    return hierarchy.overlapping_leaves(
        read_products(spark, folder, SDM).filed, read_vectoriser(spark, folder)
    )


def _read_labelled_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_products(spark, folder, taxonomy).labelled for taxonomy in TAXONOMIES]
