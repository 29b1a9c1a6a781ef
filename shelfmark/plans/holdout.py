"""Evaluation of the matcher on held-out products with ground-truth categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size, try_divide

from shelfmark.functions.vectors import is_finite_vector, normalise
from shelfmark.operators.match import best_matches, scored_pairs
from shelfmark.operators.scoring import matched
from shelfmark.operators.split import Split
from shelfmark.operators.vector_sources import STORED_FEATURES, VectorSource
from shelfmark.taxonomy import Taxonomy


def holdout_pairs(
    test: DataFrame,
    train: DataFrame,
    source: VectorSource,
    min_score: float | None = None,
) -> DataFrame:
    """Return all same-block pairs of test and training rows that score at least ``min_score``, with both leaves."""
    columns = ("scan_cd", "leaf", "block", source.column)
    return scored_pairs(
        test.select(*columns), train.select(*columns), source, min_score=min_score
    )


def holdout_matches(
    test: DataFrame,
    train: DataFrame,
    source: VectorSource,
    min_score: float | None = None,
    *,
    levels: Sequence[str] = ("leaf",),
    ties: Sequence[str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each test product's best training match, with the ``levels`` of both and an ``is_correct`` flag.

    To evaluate several experiments in one pass, union their rows and pass the columns that identify an experiment
    as ``within``.
    """
    columns = (*within, "scan_cd", *levels, "block", source.column)
    matches = best_matches(
        test.select(*columns),
        train.select(*columns),
        source,
        per=[*within, "scan_cd"],
        ties=ties or [*matched("scan_cd", *levels), *levels],
        min_score=min_score,
        on=[*within, "block"],
    )
    return matches.withColumn("is_correct", is_correct())


def holdout_matches_from_vectors(
    labelled: DataFrame, min_score: float | None = None
) -> DataFrame:
    """Split and evaluate rows with precomputed ``features`` of any dimension and scale.

    Rows with an empty or non-finite vector are dropped, and only vectors of the same dimension are compared.
    """
    valid_df = labelled.filter(is_finite_vector("features"))
    split = Split(
        valid_df.withColumns(
            {"features": normalise("features"), "dimensions": size("features")}
        )
    )
    return holdout_matches(
        split.held_out, split.train, STORED_FEATURES, min_score, within=["dimensions"]
    )


def is_correct() -> Column:
    """Return a column that is true if the predicted leaf equals the actual leaf. A null leaf counts as incorrect."""
    return coalesce(col("leaf") == col("leaf_matched"), lit(False))


def accuracy_columns() -> list[Column]:
    """Return accuracy aggregates over best matches. Unmatched products are excluded; no matches give null accuracy."""
    n_covered = count("is_correct")
    n_correct = count_if("is_correct")
    return [
        n_covered.alias("n_covered"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_covered).alias("accuracy"),
    ]


def with_label_names(matches: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Rename the actual leaf to ``label_<taxonomy>`` and the predicted leaf to ``pred_<taxonomy>`` for reporting."""
    return matches.withColumnsRenamed(
        {"leaf": f"label_{taxonomy.name}", "leaf_matched": f"pred_{taxonomy.name}"}
    )
