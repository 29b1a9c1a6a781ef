"""Evaluations across multiple splits or settings that minimise the number of passes over the pairs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shelfmark.concurrency import run_in_parallel
from shelfmark.functions.draws import SEED, hash_bucket
from shelfmark.functions.scores import SCORE_COLUMN, grade, min_passing_score
from shelfmark.functions.text import wording
from shelfmark.operators.grouping import first_per, lookup_join, pad_groups, union_all
from shelfmark.operators.match import best_matches, find_nearest_neighbours
from shelfmark.operators.split import Split, use_supplier_text
from shelfmark.operators.vector_sources import Vectoriser
from shelfmark.plans.holdout import accuracy_columns, holdout_matches, is_correct
from shelfmark.sources.products import Products
from shelfmark.sources.scratch import materialise


def cross_validate(
    labelled: DataFrame, vectoriser: Vectoriser, n_folds: int = 10, seed: int = SEED
) -> DataFrame:
    """Compute the accuracy of each fold, using all other folds as the catalogue.

    A self-join that excludes same-fold pairs evaluates all folds in a single pass.
    """
    df = labelled.withColumn("fold", hash_bucket("scan_cd", n_folds, seed))
    columns = ("scan_cd", "leaf", "fold", "block", "text")
    matches = best_matches(
        use_supplier_text(df).select(*columns),
        df.select(*columns),
        vectoriser,
        unlike="fold",
    )
    fold_sizes = df.groupBy("fold").agg(count_distinct("scan_cd").alias("n_products"))
    outcomes = union_all(
        [matches.select("fold", is_correct().alias("is_correct")), fold_sizes]
    )
    return (
        pad_groups(outcomes, "fold", range(n_folds))
        .groupBy("fold")
        .agg(zeroifnull(F.sum("n_products")).alias("n_test"), *accuracy_columns())
    )


def learning_curve(
    split: Split, vectoriser: Vectoriser, threshold: float | None
) -> DataFrame:
    """Compute coverage and accuracy on a fixed test set as the training set grows in steps of 10% of all products.

    The training sets are nested, so each product's best match per step is computed once and reused for all larger
    sets.
    """
    max_pct = 10 * int(round(split.fraction * 10, 9))
    train = split.train.withColumn(
        "from_pct", 10 * (hash_bucket("scan_cd", 10, split.seed) + 1)
    )
    train = train.filter(col("from_pct") <= max_pct)

    def explode_train_pct(df: DataFrame, start_column: str) -> DataFrame:
        return df.withColumn(
            "train_pct", explode(sequence(start_column, lit(max_pct), lit(10)))
        )

    columns = ("scan_cd", "leaf", "block", "text")
    step_matches = find_nearest_neighbours(
        split.test.select(*columns),
        train.select("from_pct", *columns),
        vectoriser,
        k=10,
        distinct=["from_pct"],
        min_score=threshold,
    )
    matches = first_per(
        explode_train_pct(step_matches, "from_pct_matched"),
        ["scan_cd", "train_pct"],
        [grade().desc(), "scan_cd_matched", "leaf_matched", "leaf"],
    )
    sizes = explode_train_pct(
        train.groupBy("from_pct").agg(count_distinct("scan_cd").alias("n_products")),
        "from_pct",
    )
    outcomes = union_all(
        [matches.select("train_pct", is_correct().alias("is_correct")), sizes]
    )
    return (
        pad_groups(outcomes, "train_pct", range(10, max_pct + 1, 10))
        .groupBy("train_pct")
        .agg(zeroifnull(F.sum("n_products")).alias("n_train"), *accuracy_columns())
    )


def accuracy_by_novelty(
    split: Split, vectoriser: Vectoriser, threshold: float | None = None
) -> DataFrame:
    """Compute hold-out accuracy by ``has_twin``: whether a training product has the same block and normalised text.

    Pack sizes of the same item are separate products and can leak across the train/test split. The accuracy without
    such a duplicate is the expected accuracy on unseen items.
    """
    join_keys = ["block", "wording"]
    held_out, train = (
        df.withColumn("wording", wording("text"))
        for df in (split.held_out, split.train)
    )
    train_keys = (
        train.filter("wording <> ''")
        .select(*join_keys, lit(True).alias("is_known"))
        .distinct()
    )
    joined = lookup_join(held_out, train_keys, join_keys, "left")
    products = joined.groupBy("scan_cd").agg((count("is_known") > 0).alias("has_twin"))
    outcomes = products.join(
        holdout_matches(split.test, split.train, vectoriser, threshold),
        "scan_cd",
        "left",
    )
    return (
        pad_groups(outcomes, "has_twin", [False, True])
        .groupBy("has_twin")
        .agg(count("scan_cd").alias("n_test"), *accuracy_columns())
    )


def compare_vectorisers(
    split: Split, vectorisers: Mapping[str, Vectoriser], threshold: float | None = None
) -> DataFrame:
    """Return one row per ``model`` with its best-match accuracy and mean scores for correct and incorrect matches."""

    def evaluate(name: str) -> DataFrame:
        return holdout_matches(
            split.test, split.train, vectorisers[name], threshold
        ).agg(
            lit(name).alias("model"),
            *accuracy_columns(),
            avg(when(col("is_correct"), col(SCORE_COLUMN))).alias("mean_right_score"),
            avg(when(~col("is_correct"), col(SCORE_COLUMN))).alias("mean_wrong_score"),
        )

    return union_all(
        run_in_parallel(
            split.labelled.sparkSession,
            [partial(evaluate, name) for name in vectorisers],
        )
    )


def compare_settings(
    inputs: Sequence[Products],
    vectorisers: Mapping[str, Vectoriser],
    thresholds: Mapping[str, float | None],
) -> DataFrame:
    """Compute hold-out accuracy for every combination of input (taxonomy and description type) and embedding type.

    ``thresholds`` maps taxonomy names to thresholds. The inputs are unioned, so there is one pass per vectoriser.
    """
    variants = [
        struct(
            lit(products.taxonomy.name).alias("run_model_type"),
            lit(products.desc_type).alias("desc_type"),
        )
        for products in inputs
    ]
    combined = union_all(
        products.labelled.withColumn("input", lit(index))
        for index, products in enumerate(inputs)
    )
    split = Split(combined, within=["input"])
    test = materialise(
        split.test.select("input", "scan_cd", "leaf", "block", "text"), "test-sets"
    )
    sizes = (
        pad_groups(test, "input", range(len(inputs)))
        .groupBy("input")
        .agg(count_distinct("scan_cd").alias("n"))
    )
    min_scores = lit(
        [min_passing_score(thresholds[products.taxonomy.name]) for products in inputs]
    )

    def evaluate(embed_type: str) -> DataFrame:
        matches = holdout_matches(
            test, split.train, vectorisers[embed_type], within=["input"]
        )
        covered = matches.filter(col(SCORE_COLUMN) > get(min_scores, "input")).select(
            "input", "is_correct"
        )
        return union_all([covered, sizes]).withColumn("embed_type", lit(embed_type))

    return (
        union_all(
            run_in_parallel(
                test.sparkSession,
                [partial(evaluate, embed_type) for embed_type in vectorisers],
            )
        )
        .withColumn("variant", get(array(*variants), "input"))
        .groupBy("variant.run_model_type", "variant.desc_type", "embed_type")
        .agg(F.sum("n").alias("n_test"), *accuracy_columns())
    )
