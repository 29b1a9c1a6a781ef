"""Review queues and match explanations for the category managers who resolve uncertain matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide, when, zeroifnull

from shelfmark.functions.scores import SCORE_COLUMN, grade, meets_threshold
from shelfmark.functions.vectors import dot, norm
from shelfmark.operators.components import connected_components, build_similarity_edges
from shelfmark.operators.grouping import most_frequent, top_k_per_group
from shelfmark.operators.lemmas import explode_lemma_embeddings
from shelfmark.operators.match import best_matches, find_nearest_neighbours
from shelfmark.operators.support import leaf_support, mutual_leaf_support
from shelfmark.operators.vector_sources import Vectoriser, VectorSource
from shelfmark.operators.vectorise import ModelVectoriser
from shelfmark.plans.assignment import unmatched_rows
from shelfmark.sources.scratch import materialise


def category_shortlist(
    unlabelled: DataFrame,
    labelled: DataFrame,
    source: VectorSource,
    threshold: float,
    top_k: int = 3,
) -> DataFrame:
    """Return each product's ``top_k`` leaves, ranked by best score and then by number of similar products."""
    queries, catalogue = _select_match_inputs(unlabelled, labelled, source)
    leaves = leaf_support(queries, catalogue, source, threshold, best_leaves=top_k)
    order_by = [grade("best_score").desc(), desc("n_close"), "leaf_matched"]
    return top_k_per_group(leaves, ["scan_cd"], order_by, top_k, "leaf_rank").select(
        "scan_cd",
        "leaf_rank",
        col("leaf_matched").alias("leaf"),
        "best_score",
        "n_close",
    )


def find_ambiguous_matches(
    unlabelled: DataFrame,
    labelled: DataFrame,
    source: VectorSource,
    threshold: float,
    margin: float = 0.02,
) -> DataFrame:
    """Find products whose best leaf meets ``threshold`` but scores within ``margin`` of the second-best leaf."""
    queries, catalogue = _select_match_inputs(unlabelled, labelled, source)
    # Subtract a small tolerance so that rounding never drops a second-best leaf within the margin.
    min_second_score = threshold - margin - 1e-6
    leaves = find_nearest_neighbours(
        queries, catalogue, source, 2, distinct=["leaf"], min_score=min_second_score
    )
    top_two = leaves.groupBy("scan_cd").agg(
        *(
            F.max(when(col("match_rank") == rank, col(column))).alias(
                f"{prefix}_{suffix}"
            )
            for rank, prefix in enumerate(("first", "second"), start=1)
            for column, suffix in (("leaf_matched", "leaf"), (SCORE_COLUMN, "score"))
        )
    )
    is_within_margin = meets_threshold(
        -margin, col("second_score") - col("first_score")
    )
    return top_two.filter(meets_threshold(threshold, "first_score") & is_within_margin)


def explain_matches(
    unlabelled: DataFrame, labelled: DataFrame, vectoriser: ModelVectoriser
) -> DataFrame:
    """Decompose each product's best score into a ``contribution`` per lemma.

    Requires an unweighted, L2-normalised mean of word vectors, since only then is the score a sum over words.
    """
    if (vectoriser.model.embed_type, vectoriser.model.norm_p) != ("word", 2):
        raise ValueError(
            "only scores of the 'word' embedding type with norm_p 2 can be split by word"
        )
    tiebreakers = ["scan_cd_matched", "leaf_matched", "text", "text_matched"]
    matches = best_matches(
        *_select_match_inputs(unlabelled, labelled, vectoriser),
        vectoriser,
        ties=tiebreakers,
    )
    with_norms = vectoriser.vectorise(matches, ["n_found", "pooled"]).select(
        "scan_cd",
        "scan_cd_matched",
        (col("n_found") * norm("pooled")).alias("length"),
        col("text").alias("own_text"),
        col("text_matched").alias("text"),
    )
    with_match_vectors = (
        vectoriser.vectorise(with_norms)
        .withColumn("text", col("own_text"))
        .drop("own_text")
    )
    contribution = zeroifnull(try_divide(dot("embedding", "features"), "length"))
    return (
        explode_lemma_embeddings(with_match_vectors, vectoriser.model)
        .groupBy("scan_cd", "lemma", "scan_cd_matched")
        .agg(F.sum(contribution).alias("contribution"))
    )


def unmatched_groups(
    unlabelled: DataFrame, labelled: DataFrame, vectoriser: Vectoriser, threshold: float
) -> DataFrame:
    """Cluster unmatched products by similarity, so that variants of a product can be labelled together."""
    unmatched = unmatched_rows(
        unlabelled.select("scan_cd", "block", "text"), labelled, vectoriser, threshold
    )
    unmatched = materialise(vectoriser.vectorise(unmatched, ["n_found"]), "unmatched")
    nodes = unmatched.select(col("scan_cd").alias("node")).distinct()
    groups = connected_components(
        nodes, build_similarity_edges(unmatched, vectoriser, threshold)
    )
    return groups.select("node", "component", "component_size").toDF(
        "scan_cd", "group_scan_cd", "group_size"
    )


def misfiled_products(
    labelled: DataFrame, source: VectorSource, threshold: float, min_neighbours: int = 2
) -> DataFrame:
    """Find labelled products with at least ``min_neighbours`` neighbours in another leaf and fewer in their own."""
    same_leaf_count = when(col("leaf") == col("leaf_matched"), col("n_close"))
    suggestions = (
        mutual_leaf_support(labelled, source, threshold)
        .groupBy("scan_cd", "leaf")
        .agg(
            most_frequent("leaf_matched", "n_close").alias("suggested_leaf"),
            F.max("n_close").alias("n_suggested"),
            zeroifnull(F.max(same_leaf_count)).alias("n_own"),
        )
    )
    return suggestions.filter(
        (col("n_suggested") >= min_neighbours) & (col("n_suggested") > col("n_own"))
    )


def _select_match_inputs(
    unlabelled: DataFrame, labelled: DataFrame, source: VectorSource
) -> tuple[DataFrame, DataFrame]:
    return unlabelled.select("scan_cd", "block", source.column), labelled.select(
        "scan_cd", "leaf", "block", source.column
    )
