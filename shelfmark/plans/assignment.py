"""Assign one category to each unlabelled product.

Throughout this module, ``catalogue`` holds the labelled rows with a non-null leaf.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    grouping_id,
    lit,
    min_by,
    struct,
    when,
)

from shelfmark.functions.scores import SCORE_COLUMN, meets_threshold
from shelfmark.operators.grouping import (
    rebalance_for_parallelism,
    anti_join,
    most_frequent,
    first_per,
    lookup_join,
    union_all,
)
from shelfmark.operators.match import BLOCK_KEYS, best_matches, find_nearest_neighbours
from shelfmark.operators.scoring import matched
from shelfmark.operators.vector_sources import Vectoriser, VectorSource
from shelfmark.sources.products import Products
from shelfmark.sources.scratch import materialise
from shelfmark.taxonomy import PATH


def best_categories(
    unlabelled: DataFrame,
    catalogue: DataFrame,
    source: VectorSource,
    min_score: float | None = None,
    *,
    levels: Sequence[str] = ("leaf",),
    on: Sequence[str] = BLOCK_KEYS,
) -> DataFrame:
    """Return each product's most similar labelled product, with the match's category ``levels`` and score."""
    matches = best_matches(
        unlabelled.select("scan_cd", *on, source.column),
        catalogue.select("scan_cd", *levels, *on, source.column),
        source,
        min_score=min_score,
        on=on,
    )
    return matches.withColumnsRenamed(dict(zip(matched(*levels), levels)))


def nearest_products(
    unlabelled: DataFrame, catalogue: DataFrame, source: VectorSource, k: int
) -> DataFrame:
    """Return each product's ``k`` most similar labelled products, ranked, with their leaves."""
    neighbours = find_nearest_neighbours(
        unlabelled.select("scan_cd", "block", source.column),
        catalogue.select("scan_cd", "leaf", "block", source.column),
        source,
        k,
    )
    return neighbours.select(
        "scan_cd",
        "match_rank",
        "scan_cd_matched",
        col("leaf_matched").alias("leaf"),
        SCORE_COLUMN,
    )


def majority_vote(neighbours: DataFrame) -> DataFrame:
    """Return the most frequent leaf among each product's :func:`nearest_products`, breaking ties by best rank."""
    votes = neighbours.groupBy("scan_cd", "leaf").agg(
        count("*").alias("n"), F.min("match_rank").alias("best_rank")
    )
    return votes.groupBy("scan_cd").agg(
        min_by("leaf", struct(-col("n"), "best_rank")).alias("leaf"),
        F.max("n").cast("int").alias("n_votes"),
        F.sum("n").cast("int").alias("n_voters"),
    )


def unmatched_rows(
    unlabelled: DataFrame, catalogue: DataFrame, source: VectorSource, threshold: float
) -> DataFrame:
    """Return all rows for products with no match that meets ``threshold``."""
    return lookup_join(
        unlabelled,
        best_categories(unlabelled, catalogue, source, threshold),
        ["scan_cd"],
        "left_anti",
    )


def assignment_status(
    unlabelled: DataFrame,
    catalogue: DataFrame,
    vectoriser: Vectoriser,
    threshold: float,
) -> DataFrame:
    """Report every product's assigned leaf, or the first reason it could not be assigned one."""
    df = vectoriser.vectorise(
        rebalance_for_parallelism(unlabelled.select("scan_cd", "block", "text")),
        ["n_found"],
        keep_all=True,
    )
    has_vector = col("n_found").isNotNull()
    products = df.groupBy("scan_cd").agg(
        bool_or(has_vector).alias("has_vector"),
        bool_or(has_vector & col("block").isNotNull()).alias("has_block"),
    )
    status = (
        when(meets_threshold(threshold), "assigned")
        .when(col(SCORE_COLUMN).isNotNull(), "below_threshold")
        .when(~col("has_vector"), "no_vector")
        .when(~col("has_block"), "no_block")
        .otherwise("unknown_block")
    )
    return products.join(
        best_categories(unlabelled, catalogue, vectoriser), "scan_cd", "left"
    ).select(
        "scan_cd",
        status.alias("status"),
        when(meets_threshold(threshold), col("leaf")).alias("leaf"),
        SCORE_COLUMN,
    )


def propagate_by_description(
    unlabelled: DataFrame,
    queries: DataFrame,
    catalogue: DataFrame,
    source: VectorSource,
) -> DataFrame:
    """Propagate each query's best leaf to all products with the same till description.

    ``same_block`` is false if the product was never in the block where the category was matched.
    """
    matches = best_matches(
        queries.dropna(subset=["scan_desc"]),
        catalogue.select("scan_cd", "leaf", "block", source.column),
        source,
        per=["scan_desc", "block"],
    )
    labels = matches.withColumnsRenamed(
        {"scan_cd": "query_scan_cd", "block": "query_block", "leaf_matched": "leaf"}
    )
    return (
        lookup_join(
            unlabelled.select("scan_cd", "scan_desc", "block"), labels, ["scan_desc"]
        )
        .groupBy("scan_cd", "scan_desc", "query_scan_cd", "leaf", SCORE_COLUMN)
        .agg(bool_or(col("block").eqNullSafe(col("query_block"))).alias("same_block"))
    )


def assign_with_fallbacks(
    attempts: Mapping[str, Products], vectoriser: Vectoriser, threshold: float
) -> DataFrame:
    """Try each description type in order, then fall back to the most frequent leaf in the product's block.

    ``decided_by`` records which step assigned the leaf. ``attempts`` maps names to the same tables with different
    texts. Each attempt only scores products that are still unassigned, so the expensive long descriptions are read
    for few of them.
    """
    assignments: list[DataFrame] = []

    def filter_unassigned(df: DataFrame) -> DataFrame:
        return anti_join(df, union_all(assignments), ["scan_cd"]) if assignments else df

    for name, products in attempts.items():
        matches = best_categories(
            filter_unassigned(products.unlabelled),
            products.filed,
            vectoriser,
            threshold,
        )
        assignments.append(
            materialise(
                matches.select(
                    "scan_cd", lit(name).alias("decided_by"), "leaf", SCORE_COLUMN
                ),
                name,
            )
        )

    first_attempt = next(iter(attempts.values()))
    fallbacks = _most_common_block_leaf(
        filter_unassigned(first_attempt.unlabelled), first_attempt.filed
    )
    fallback_method = when(col("leaf").isNotNull(), "block").otherwise("none")
    return union_all(
        [*assignments, fallbacks.withColumn("decided_by", fallback_method)]
    )


def most_common_parents(labelled: DataFrame) -> DataFrame:
    """Return the most frequent ``parent`` for each ``leaf``."""
    parent_counts = (
        labelled.dropna(subset=["leaf", "parent"]).groupBy("leaf", "parent").count()
    )
    return parent_counts.groupBy("leaf").agg(
        most_frequent("parent", "count").alias("parent")
    )


def match_in_sibling_blocks(
    unlabelled: DataFrame,
    catalogue: DataFrame,
    parents: DataFrame,
    source: VectorSource,
    threshold: float,
) -> DataFrame:
    """Retry unmatched products against all blocks under the same parent.

    Blocks are leaves of the other taxonomy, and ``parents`` holds that taxonomy's :func:`most_common_parents`.
    """
    families = parents.select(col("leaf").alias("block"), col("parent").alias("family"))
    unmatched = unmatched_rows(
        unlabelled.select("scan_cd", "block", source.column),
        catalogue,
        source,
        threshold,
    )
    unmatched = materialise(lookup_join(unmatched, families, ["block"]), "unmatched")
    return best_categories(
        unmatched,
        lookup_join(catalogue, families, ["block"]),
        source,
        threshold,
        on=["family"],
    )


def rollup(assignments: DataFrame) -> DataFrame:
    """Compute the product count and mean score per category at each depth, from 0 (grand total) to 4 (leaves)."""
    levels = PATH[::-1]
    depth = len(levels) - bit_count(grouping_id())
    totals = assignments.rollup(*levels).agg(
        depth.alias("path_depth"),
        count("*").alias("n_products"),
        avg(SCORE_COLUMN).alias("mean_score"),
    )
    return totals.select("path_depth", *levels, "n_products", "mean_score")


def _most_common_block_leaf(unlabelled: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each product, return the leaf with the most labelled products in any one of its blocks, or null if none."""
    counts = catalogue.groupBy("block", "leaf").agg(
        count_distinct("scan_cd").alias("n_products")
    )
    order = [desc_nulls_last("n_products"), "leaf"]
    joined = lookup_join(
        unlabelled.select("scan_cd", "block"),
        first_per(counts, ["block"], order),
        ["block"],
        "left",
    )
    return first_per(joined, ["scan_cd"], order).select("scan_cd", "leaf")
