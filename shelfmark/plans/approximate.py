"""Approximate nearest-neighbour searches that avoid scoring every pair in a block, but may miss a few matches.

Every returned score is the exact score of an actual pair. See :mod:`shelfmark.operators.cells` for the index and for
``reach``, which controls the trade-off between cost and recall.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when

from shelfmark.functions.scores import SCORE_COLUMN, grade
from shelfmark.operators.cells import CELL_KEYS, QUERY_KEYS, REACH, CellIndex
from shelfmark.operators.grouping import (
    rebalance_for_parallelism,
    anti_join,
    first_per,
    lookup_join,
    union_all,
)
from shelfmark.operators.match import best_matches, scored_pairs
from shelfmark.operators.vector_sources import Vectoriser
from shelfmark.sources.scratch import materialise

# Below this score, a match from outside a product's block is unreliable, so it need not be the best one.
PLAUSIBLE_SCORE = 0.80


def approx_best_categories(
    unlabelled: DataFrame,
    labelled: DataFrame,
    vectoriser: Vectoriser,
    *,
    tolerance: float = 0.01,
    matters_from: float = -1,
    reach: float = REACH,
) -> DataFrame:
    """Return a match for every product that has one, almost always within ``tolerance`` of its best score.

    Each product probes its own cell first, then only cells that could contain a clearly better match. Other cells are
    not probed for matches scoring below ``matters_from``, which saves the most work for products with no good match.
    """
    index = CellIndex.of(unlabelled, labelled, vectoriser)
    initial = best_matches(
        index.queries,
        index.catalogue,
        vectoriser,
        per=[*QUERY_KEYS, "cell"],
        on=CELL_KEYS,
    )
    initial = materialise(
        first_per(union_all([initial, index.queries]), QUERY_KEYS, [SCORE_COLUMN]),
        "home-matches",
    )
    min_score = when(isnull(SCORE_COLUMN), float("-inf")).otherwise(
        greatest(col(SCORE_COLUMN) + tolerance, lit(matters_from))
    )
    probes = index.further_visits(initial, min_score, reach)
    matches = union_all(
        [
            initial.dropna(subset=[SCORE_COLUMN]),
            best_matches(probes, index.catalogue, vectoriser, on=CELL_KEYS),
        ]
    )
    best = first_per(
        matches, ["scan_cd"], [grade().desc(), "scan_cd_matched", "leaf_matched"]
    )
    return best.select(
        "scan_cd", "scan_cd_matched", col("leaf_matched").alias("leaf"), SCORE_COLUMN
    )


def approx_candidate_pairs(
    unlabelled: DataFrame,
    labelled: DataFrame,
    vectoriser: Vectoriser,
    threshold: float,
    reach: float = REACH,
) -> DataFrame:
    """Return nearly all distinct ``scan_cd, scan_cd_matched, leaf`` matches per block that meet ``threshold``."""
    index = CellIndex.of(unlabelled, labelled, vectoriser)
    probes = index.further_visits(index.queries, lit(threshold), reach)
    probes = probes.unionByName(index.queries.select(*probes.columns))
    pairs = scored_pairs(
        probes, index.catalogue, vectoriser, min_score=threshold, on=CELL_KEYS
    )
    return pairs.groupBy(
        "scan_cd", "scan_cd_matched", col("leaf_matched").alias("leaf")
    ).agg(F.max(SCORE_COLUMN).alias(SCORE_COLUMN))


def match_orphans(
    unlabelled: DataFrame, labelled: DataFrame, vectoriser: Vectoriser
) -> DataFrame:
    """Match products that share no block with any labelled product against a cell index of the whole catalogue."""
    queries, catalogue = (
        rebalance_for_parallelism(df.select(*QUERY_KEYS))
        for df in (unlabelled, labelled)
    )
    valid_queries = vectoriser.vectorise(queries, ["n_found"])
    blocks = (
        vectoriser.vectorise(catalogue, ["n_found"])
        .select("block", lit(True).alias("has_partners"))
        .distinct()
    )
    flagged = lookup_join(valid_queries, blocks, ["block"], "left").select(
        "scan_cd", "text", "has_partners"
    )
    flagged = materialise(flagged, "usable-rows")
    orphans = anti_join(
        flagged.filter("has_partners IS NULL"),
        flagged.filter("has_partners"),
        ["scan_cd"],
    )
    inputs = (df.withColumn("block", lit("all")) for df in (orphans, labelled))
    return approx_best_categories(
        *inputs, vectoriser, tolerance=0.02, matters_from=PLAUSIBLE_SCORE
    )
