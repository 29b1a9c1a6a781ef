"""Confidence scoring and reranking from nearest-neighbour features, such as label agreement and score margin.

Both models are fitted on the training products only. Each product's supplier text is matched against all the other
products (leave-one-out), which yields real candidates labelled as correct or incorrect.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    ln,
    when,
)

from shelfmark.concurrency import run_in_parallel
from shelfmark.functions.scores import SCORE_COLUMN
from shelfmark.functions.vectors import dot
from shelfmark.operators.grouping import first_per
from shelfmark.operators.match import find_nearest_neighbours
from shelfmark.operators.split import use_supplier_text
from shelfmark.operators.vector_sources import Vectoriser
from shelfmark.plans.holdout import is_correct
from shelfmark.sources.scratch import materialise

N_CANDIDATES = 10

# Softmax temperatures, one feature each. Scoring this much lower scales a candidate's vote weight by 1/e.
VOTE_TEMPERATURES = (0.03, 0.15)


def match_with_confidence(
    queries: DataFrame, train: DataFrame, vectoriser: Vectoriser
) -> DataFrame:
    """Return each query product's best match in ``train`` and the predicted ``confidence`` that its leaf is correct."""
    return _score_candidates(queries, train, vectoriser, col("match_rank") == 1)


def rerank(queries: DataFrame, train: DataFrame, vectoriser: Vectoriser) -> DataFrame:
    """Rerank each query product's nearest candidates and return the one most likely to have the correct leaf."""
    return first_per(
        _score_candidates(queries, train, vectoriser, lit(True)),
        ["scan_cd"],
        [desc("confidence"), "match_rank"],
    )


def _score_candidates(
    queries: DataFrame, train: DataFrame, vectoriser: Vectoriser, predicate: Column
) -> DataFrame:
    """Return query candidates with a predicted ``confidence``. ``predicate`` filters training and query candidates."""

    def fit() -> Column:
        return _fit_confidence_model(
            _generate_candidates(
                use_supplier_text(train), train, vectoriser, "scan_cd"
            ).filter(predicate)
        )

    confidence, candidates_df = run_in_parallel(
        train.sparkSession,
        [fit, partial(_generate_candidates, queries, train, vectoriser)],
    )
    return (
        candidates_df.filter(predicate)
        .withColumn("confidence", confidence)
        .drop("signals")
    )


def _generate_candidates(
    queries: DataFrame,
    train: DataFrame,
    vectoriser: Vectoriser,
    unlike: str | None = None,
) -> DataFrame:
    """Return each product's top candidate per leaf, with features aggregated over all its neighbours in ``signals``.

    The query's own leaf is passed through but never used.
    """
    columns = ("scan_cd", "leaf", "block", "text")
    candidates_df = find_nearest_neighbours(
        queries.select(*(column for column in columns if column in queries.columns)),
        train.select(*columns),
        vectoriser,
        N_CANDIDATES,
        distinct=["scan_cd", "leaf"],
        unlike=unlike,
    )
    product_window = Window.partitionBy("scan_cd")
    leaf_window = Window.partitionBy("scan_cd", "leaf_matched")
    candidates_df = candidates_df.withColumn(
        "best_rank", F.min("match_rank").over(leaf_window)
    )
    is_top_leaf = col("best_rank") == 1
    top_score = F.max(SCORE_COLUMN).over(product_window)
    runner_up_score = F.max(when(~is_top_leaf, col(SCORE_COLUMN))).over(product_window)
    competing_score = when(
        is_top_leaf, coalesce(runner_up_score, F.min(SCORE_COLUMN).over(product_window))
    ).otherwise(top_score)
    vote_weights = [
        exp(col(SCORE_COLUMN) / temperature) for temperature in VOTE_TEMPERATURES
    ]
    features = array(
        col(SCORE_COLUMN),
        avg(SCORE_COLUMN).over(leaf_window),
        col(SCORE_COLUMN) - competing_score,
        ln(count("*").over(leaf_window)),
        ln(count("*").over(product_window)),
        *(
            F.sum(weight).over(leaf_window) / F.sum(weight).over(product_window)
            for weight in vote_weights
        ),
    )
    return (
        candidates_df.withColumn("signals", features)
        .filter("match_rank = best_rank")
        .drop("best_rank")
    )


def _fit_confidence_model(candidates_df: DataFrame) -> Column:
    """Fit a logistic regression on candidate correctness and return it as a column expression over ``signals``."""
    examples_df = materialise(
        candidates_df.select("signals", is_correct().cast("double").alias("label")),
        "signals",
    )
    n_examples, n_correct = examples_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_correct in (0, n_examples):
        return lit((n_correct + 1) / (n_examples + 2))
    estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    model = estimator.fit(
        examples_df.withColumn("features", array_to_vector("signals"))
    )
    return 1 / (
        1
        + exp(
            -model.intercept
            - dot("signals", lit(model.coefficients.toArray().tolist()))
        )
    )
