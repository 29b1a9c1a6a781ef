"""Multinomial naive Bayes with one classifier per block, all trained and applied together.

A leaf's log-probability for a text is linear in the text's lemma counts::

    log prior  +  sum over lemmas of count * log(occurrences in leaf + 1)  -  length * log(leaf total + vocabulary size)

Leaves and texts are therefore encoded as sparse vectors and scored by the tiled matcher, which avoids producing a row
for every text-leaf pair in a block. Leaves with too many lemmas to fit in one row fall back to a join with the texts
on block and term.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exp,
    first,
    greatest,
    inline,
    lit,
    ln,
    log1p,
    lower,
    struct,
    when,
)

from shelfmark.concurrency import run_in_parallel
from shelfmark.functions.scores import grade
from shelfmark.limits import TILE_ROWS
from shelfmark.operators.grouping import (
    rebalance_for_parallelism,
    first_per,
    lookup_join,
    semi_join,
    union_all,
)
from shelfmark.operators.lemmas import explode_lemmas, text_id
from shelfmark.operators.scoring import Reduction, Slab, score_blocks
from shelfmark.operators.tiling import Tiling
from shelfmark.operators.vector_sources import TERM_WEIGHTS
from shelfmark.sources.scratch import materialise
from shelfmark.sources.text_model import Dictionary

# Two reserved terms added to every vector. The control character prevents collisions with real lemmas.
PRIOR_TERM = "\x00prior"
LENGTH_TERM = "\x00length"

TEXT = ["block", "text_id"]
LEAF = ["block", "leaf"]

# Maximum number of terms in a leaf vector, as a fraction of the tile row limit.
TERMS_PER_TILE_ROW = 0.25


def predict_leaves(
    unlabelled_df: DataFrame,
    labelled_df: DataFrame,
    dictionary: Dictionary,
    keep_all: bool = False,
) -> DataFrame:
    """Predict the ``leaf`` and its ``probability`` for each distinct ``scan_cd, block, text``.

    Rows whose block has no labelled rows are dropped, or get null predictions if ``keep_all`` is set.
    """
    spark = labelled_df.sparkSession
    examples_df = labelled_df.select(*LEAF, "text").dropna(subset=["block"])
    # Also count each example under a null lemma, so the priors are computed in the same pass.
    counts_df = (
        union_all(
            [
                explode_lemmas(rebalance_for_parallelism(examples_df), dictionary),
                examples_df,
            ]
        )
        .groupBy(*LEAF, "lemma")
        .count()
    )
    counts_df = materialise(counts_df, "leaf-lemmas")

    normalised_text = lower(coalesce("text", lit("")))
    products_df = unlabelled_df.select(
        "scan_cd", "block", "text", text_id(normalised_text)
    )
    texts_df = products_df.select(*TEXT, normalised_text.alias("text")).distinct()
    input_dfs = [
        _build_term_vectors(texts_df, counts_df, dictionary),
        _compute_leaf_statistics(counts_df),
    ]
    texts_df, leaves_df = run_in_parallel(
        spark, [partial(materialise, df, "terms") for df in input_dfs]
    )

    within_term_limit = col("n_lemmas") <= TERMS_PER_TILE_ROW * TILE_ROWS.of(spark)
    candidates_df = _score_in_tiles(
        texts_df, leaves_df.filter(within_term_limit), counts_df
    )
    if not leaves_df.filter(~within_term_limit).isEmpty():
        candidates_df = candidates_df.unionByName(
            _score_by_join(texts_df, leaves_df.filter(~within_term_limit), counts_df)
        )
    return lookup_join(
        products_df.distinct(),
        _select_top_leaf(candidates_df),
        TEXT,
        "left" if keep_all else "inner",
    ).drop("text_id")


def predict_departments(
    unlabelled_df: DataFrame, labelled_df: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Return ``pred_department`` and ``probability`` per distinct ``scan_cd, text``, using one model for all blocks.

    Used to route products that have no usable block. Both columns are null if no labelled row has a department.
    """
    global_block = lit("all").alias("block")
    examples_df = labelled_df.select(
        global_block, col("root").alias("leaf"), "text"
    ).dropna(subset=["leaf"])
    texts_df = unlabelled_df.select("scan_cd", global_block, "text")
    predictions_df = predict_leaves(texts_df, examples_df, dictionary, keep_all=True)
    return predictions_df.drop("block").withColumnRenamed("leaf", "pred_department")


def _build_term_vectors(
    texts_df: DataFrame, counts_df: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Build each text's ``terms``: one per occurrence of a lemma in its block's vocabulary, plus both fixed terms."""
    known_lemmas_df = semi_join(
        explode_lemmas(texts_df, dictionary), counts_df, ["block", "lemma"]
    )
    terms = concat(_fixed_terms(lit(1), count("lemma")), _lemma_terms(lit(1)))
    return (
        union_all([known_lemmas_df, texts_df]).groupBy(*TEXT).agg(terms.alias("terms"))
    )


def _compute_leaf_statistics(counts_df: DataFrame) -> DataFrame:
    """Compute ``n_lemmas`` and the two ``fixed_terms`` (prior and length) for each leaf."""
    n_rows = F.sum(when(col("lemma").isNull(), col("count")))
    blocks_df = counts_df.groupBy("block").agg(
        n_rows.alias("block_rows"), count_distinct("lemma").alias("vocabulary")
    )
    leaves_df = counts_df.groupBy(*LEAF).agg(
        n_rows.alias("n_rows"),
        (F.sum("count") - n_rows).alias("n_words"),
        count("lemma").alias("n_lemmas"),
    )
    log_prior = ln(col("n_rows") / col("block_rows"))
    length_weight = -ln(greatest(col("n_words") + col("vocabulary"), lit(1)))
    fixed_terms = _fixed_terms(log_prior, length_weight).alias("fixed_terms")
    return lookup_join(leaves_df, blocks_df, ["block"]).select(
        *LEAF, "n_lemmas", fixed_terms
    )


def _score_in_tiles(
    texts_df: DataFrame, leaves_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Return each text's top candidate leaves with their ``log_joint``.

    The log-sum-exp of their ``log_evidence`` equals the log evidence over all leaves, including pruned ones.
    """
    terms = concat(first("fixed_terms"), _lemma_terms(log1p("count")))
    vectors_df = materialise(
        lookup_join(counts_df, leaves_df, LEAF)
        .groupBy(*LEAF)
        .agg(terms.alias("terms")),
        "leaf-terms",
    )
    reduction = Reduction(
        _select_candidate_leaves,
        yields="log_joint double, log_evidence double",
        order=["leaf"],
    )
    return score_blocks(
        texts_df, vectors_df, TERM_WEIGHTS, reduction, Tiling(), keep=["block"]
    )


def _score_by_join(
    texts_df: DataFrame, leaves_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Score like :func:`_score_in_tiles`, but return every text-leaf pair and never collect a leaf's terms in a row."""
    lemma_terms_df = semi_join(counts_df, leaves_df, LEAF).selectExpr(
        *LEAF, "lemma AS term", "log1p(count) AS weight"
    )
    parameters_df = lemma_terms_df.unionByName(
        leaves_df.select(*LEAF, inline("fixed_terms"))
    )
    parameters_df = parameters_df.withColumnsRenamed(
        {"leaf": "leaf_matched", "weight": "parameter"}
    )
    log_joint = F.sum(col("weight") * col("parameter"))
    return (
        lookup_join(
            texts_df.select(*TEXT, inline("terms")), parameters_df, ["block", "term"]
        )
        .groupBy(*TEXT, "leaf_matched")
        .agg(log_joint.alias("log_joint"), log_joint.alias("log_evidence"))
    )


def _select_top_leaf(candidates_df: DataFrame) -> DataFrame:
    """Return each text's most probable leaf. Subtract the maximum ``log_joint`` before ``exp`` to avoid underflow."""
    text_window = Window.partitionBy(*TEXT)
    with_max_df = candidates_df.withColumn("top", F.max("log_joint").over(text_window))
    evidence = F.sum(exp(col("log_evidence") - col("top"))).over(text_window)
    posteriors_df = with_max_df.withColumn(
        "probability", exp(col("log_joint") - col("top")) / evidence
    )
    top_leaves_df = first_per(
        posteriors_df, TEXT, [grade("probability").desc(), "leaf_matched"]
    )
    return top_leaves_df.select(*TEXT, col("leaf_matched").alias("leaf"), "probability")


def _term_struct(name: Column, weight: Column) -> Column:
    return struct(name.alias("term"), weight.cast("double").alias("weight"))


def _lemma_terms(weight: Column) -> Column:
    return collect_list(
        when(col("lemma").isNotNull(), _term_struct(col("lemma"), weight))
    )


def _fixed_terms(prior: Column, length: Column) -> Column:
    return array(
        _term_struct(lit(PRIOR_TERM), prior), _term_struct(lit(LENGTH_TERM), length)
    )


def _select_candidate_leaves(slab: Slab) -> tuple[np.ndarray, ...]:
    """Select the leaves that could rank first after rounding, and attach the tile's total evidence to the top leaf.

    Ties go to the lowest leaf, so a candidate must outscore all preceding leaves and be close to the maximum.
    """
    log_joint = slab.scores
    running_max = np.maximum.accumulate(log_joint, axis=1)
    row_max = running_max[:, -1:]
    is_candidate = log_joint > row_max - 1
    is_candidate[:, 1:] &= log_joint[:, 1:] > running_max[:, :-1]
    rows, columns = np.nonzero(is_candidate)
    log_sum_exp = row_max[:, 0] + np.log(np.exp(log_joint - row_max).sum(axis=1))
    values = log_joint[rows, columns]
    return (
        rows,
        columns,
        values,
        np.where(values == row_max[rows, 0], log_sum_exp[rows], -np.inf),
    )
