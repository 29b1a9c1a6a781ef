"""Taxonomy structure derived from labelled products: parent conflicts, leaf overlaps and cross-taxonomy mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    split,
    struct,
)

from shelfmark.functions.scores import SCORE_COLUMN
from shelfmark.operators.centres import centres
from shelfmark.operators.components import connected_components
from shelfmark.operators.grouping import (
    rebalance_for_parallelism,
    most_frequent,
    lookup_join,
)
from shelfmark.operators.match import scored_pairs
from shelfmark.operators.vector_sources import STORED_FEATURES
from shelfmark.operators.vectorise import ModelVectoriser
from shelfmark.sources.scratch import materialise
from shelfmark.taxonomy import PATH, Taxonomy


def hierarchy_conflicts(labelled: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """List the parents of categories with multiple parents, flagging the one with the most products as ``is_main``."""
    edges = [
        struct(
            lit(taxonomy.levels[child]).alias("child_level"),
            col(child).alias("child_name"),
            col(parent).alias("parent_name"),
        )
        for child, parent in zip(PATH, PATH[1:])
    ]
    child_keys = ["child_level", "child_name"]
    parent_counts = (
        labelled.select("scan_cd", inline(array(*edges)))
        .dropna()
        .groupBy(*child_keys, "parent_name")
        .agg(count_distinct("scan_cd").alias("n_products"))
    )
    conflicts = (
        parent_counts.groupBy(*child_keys)
        .agg(
            count("*").alias("n_parents"),
            most_frequent("parent_name", "n_products").alias("main"),
        )
        .filter("n_parents > 1")
    )
    return lookup_join(parent_counts, conflicts, child_keys).select(
        lit(taxonomy.name).alias("taxonomy"),
        *parent_counts.columns,
        (col("parent_name") == col("main")).alias("is_main"),
    )


def leaf_pairings(mch: DataFrame, sdm: DataFrame) -> DataFrame:
    """Union both labelled tables as ``scan_cd, mch_leaf, sdm_leaf``. Each one's block is the other taxonomy's leaf."""
    pairings = mch.select("scan_cd", "leaf", "block").union(
        sdm.select("scan_cd", "block", "leaf")
    )
    return pairings.toDF("scan_cd", "mch_leaf", "sdm_leaf")


def build_crosswalk(pairings: DataFrame) -> DataFrame:
    """Count the products shared by each pair of MCH and SDM leaves, with their fraction of each leaf's total."""
    pair_counts = _count_shared_products(pairings)
    result = pair_counts
    for name in ("mch", "sdm"):
        totals = pair_counts.groupBy(f"{name}_leaf").agg(
            F.sum("n_products").alias("total")
        )
        result = lookup_join(result, totals, [f"{name}_leaf"])
        result = result.withColumn(
            f"share_of_{name}", col("n_products") / col("total")
        ).drop("total")
    return result


def leaf_components(pairings: DataFrame, min_products: int = 2) -> DataFrame:
    """Find the connected components of leaves linked by shared products across both taxonomies.

    The leaves of a component can only be reorganised together. An edge requires at least ``min_products`` shared
    products, so that a single mislabelled product doesn't merge two components.
    """
    nodes = [concat(lit(f"{name}:"), f"{name}_leaf") for name in ("mch", "sdm")]
    leaves = pairings.select(explode(array(*nodes)).alias("node")).dropna().distinct()
    edges = (
        _count_shared_products(pairings)
        .filter(col("n_products") >= min_products)
        .select(*nodes)
    )
    parts = split("node", ":", 2)
    return connected_components(leaves, edges).select(
        parts[0].alias("taxonomy"),
        parts[1].alias("leaf_name"),
        col("component").alias("component_name"),
        col("component_size").alias("n_leaves"),
    )


def overlapping_leaves(
    labelled: DataFrame, vectoriser: ModelVectoriser, min_score: float = 0.80
) -> DataFrame:
    """Find merge candidates: pairs of leaves that share a block and have similar centroids."""
    vectorised = vectoriser.vectorise(
        rebalance_for_parallelism(labelled.select("block", "leaf", "text")), ["n_found"]
    )
    block_leaves = vectorised.select("block", "leaf").dropna().distinct()
    centroids = materialise(
        lookup_join(block_leaves, centres(labelled, vectoriser), ["leaf"]),
        "leaf-centres",
    )
    return (
        scored_pairs(centroids, centroids, STORED_FEATURES, min_score=min_score)
        .filter(col("leaf") < col("leaf_matched"))
        .groupBy(col("leaf").alias("leaf_a"), col("leaf_matched").alias("leaf_b"))
        .agg(
            count("*").alias("n_shared_blocks"), F.max(SCORE_COLUMN).alias(SCORE_COLUMN)
        )
    )


def _count_shared_products(pairings: DataFrame) -> DataFrame:
    return (
        pairings.dropna()
        .groupBy("mch_leaf", "sdm_leaf")
        .agg(count_distinct("scan_cd").alias("n_products"))
    )
