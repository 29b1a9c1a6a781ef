"""Match quality metrics for tuning thresholds and settings.

``matches`` always means the result of :func:`shelfmark.plans.holdout.holdout_matches`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    percentile,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfmark.functions.draws import SEED
from shelfmark.functions.scores import SCORE_COLUMN, grade, score_bucket, score_percent
from shelfmark.operators.bootstrap import bootstrap_shares
from shelfmark.operators.grouping import lookup_join, pad_groups, with_running_total
from shelfmark.sources.scratch import materialise
from shelfmark.taxonomy import Taxonomy

LOWEST_THRESHOLD_PCT = 50


def threshold_sweep(matches: DataFrame, test: DataFrame) -> DataFrame:
    """Compute coverage and accuracy at every whole-percent threshold in one pass over the best matches."""
    n_test = test.agg(count_distinct("scan_cd")).scalar()
    counts = _counts_by_threshold(
        pad_groups(matches.withColumn("all", lit(0)), "all", [0]), "all"
    )
    return counts.withColumn("n_test", n_test).select(
        "threshold_pct",
        "n_test",
        "n_covered",
        "n_correct",
        try_divide("n_covered", "n_test").alias("coverage"),
        try_divide("n_correct", "n_covered").alias("accuracy"),
    )


def lowest_safe_thresholds(
    matches: DataFrame, by: str, min_accuracy_pct: int = 90, min_matches: int = 10
) -> DataFrame:
    """Find the lowest threshold that satisfies ``min_matches`` and ``min_accuracy_pct`` for each value of ``by``."""
    is_safe = (col("n_covered") >= min_matches) & (
        100 * col("n_correct") >= min_accuracy_pct * col("n_covered")
    )
    min_threshold = F.min(
        when(is_safe, struct("threshold_pct", "n_covered", "n_correct"))
    )
    return (
        _counts_by_threshold(_filter_labelled_matches(matches), by)
        .groupBy(by, "n_matches")
        .agg(min_threshold.alias("lowest"))
        .select(by, "n_matches", "lowest.*")
    )


def accuracy_by_level(matches: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute accuracy at each hierarchy level, to distinguish leaf-level errors from higher-level ones."""
    level_counts = [
        struct(
            lit(stored_name).alias("level_name"),
            count(level).alias("n_judged"),
            count_if(col(level) == col(f"{level}_matched")).alias("n_correct"),
        )
        for level, stored_name in taxonomy.levels.items()
    ]
    counts = matches.agg(array(*level_counts).alias("levels")).select(inline("levels"))
    return counts.withColumn("accuracy", try_divide("n_correct", "n_judged"))


def leaf_precision_recall(matches: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for every leaf that occurs as an actual or predicted category."""
    exploded_leaves = posexplode(array("leaf", "leaf_matched")).alias("side", "leaf")
    occurrences = _filter_labelled_matches(matches).select(
        "is_correct", exploded_leaves
    )
    is_actual = col("side") == 0
    counts = occurrences.groupBy("leaf").agg(
        count_if(is_actual).alias("n_actual"),
        count_if(~is_actual).alias("n_predicted"),
        count_if(is_actual & col("is_correct")).alias("n_correct"),
    )
    return counts.withColumns(
        {
            "leaf_precision": try_divide("n_correct", "n_predicted"),
            "leaf_recall": try_divide("n_correct", "n_actual"),
            "f1": 2 * col("n_correct") / (col("n_actual") + col("n_predicted")),
        }
    )


def leaf_confusions(matches: DataFrame) -> DataFrame:
    """Summarise misclassifications by actual and predicted leaf: count, share of the actual leaf and mean score."""
    confusion_matrix = (
        _filter_labelled_matches(matches)
        .groupBy("leaf", "leaf_matched")
        .agg(
            count("*").alias("n_products"),
            avg(SCORE_COLUMN).alias("mean_score"),
            F.min("scan_cd").alias("example"),
        )
    )
    totals = confusion_matrix.groupBy("leaf").agg(F.sum("n_products").alias("n_judged"))
    misclassified = confusion_matrix.filter(col("leaf") != col("leaf_matched"))
    return lookup_join(misclassified, totals, ["leaf"]).select(
        "leaf",
        "leaf_matched",
        "n_products",
        (col("n_products") / col("n_judged")).alias("label_share"),
        "mean_score",
        col("example").alias("example_scan_cd"),
    )


def roc_auc(matches: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC: the probability that a correct match scores higher than an incorrect one.

    It is computed from ranks to avoid pairwise comparisons.
    """
    histogram = (
        _filter_labelled_matches(matches)
        .groupBy(grade().alias("grade"), score_bucket().alias("band"))
        .agg(
            count_if("is_correct").alias("n_right"),
            count_if(~col("is_correct")).alias("n_wrong"),
        )
    )
    ranked = with_running_total(histogram, "n_wrong", [], col("band"), ["grade"])
    n_correct = zeroifnull(F.sum("n_right"))
    n_incorrect = zeroifnull(F.sum("n_wrong"))
    u_statistic = F.sum(col("n_right") * (col("preceding") + col("n_wrong") / 2))
    return ranked.agg(
        n_correct.alias("n_right"),
        n_incorrect.alias("n_wrong"),
        try_divide(u_statistic, n_correct.cast("double") * n_incorrect).alias(
            "roc_auc"
        ),
    )


def accuracy_interval(
    matches: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 5000,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with the accuracy and its percentile bootstrap confidence interval.

    Whole leaves are resampled (a cluster bootstrap), since outcomes within a leaf tend to be correlated.
    """
    count_exprs = count("*").alias("n_trials"), count_if("is_correct").alias("n_hits")
    leaf_counts = materialise(
        _filter_labelled_matches(matches).groupBy("leaf").agg(*count_exprs),
        "leaf-outcomes",
    )
    tail = (1 - confidence) / 2
    bounds = bootstrap_shares(leaf_counts, n_resamples, seed).agg(
        percentile("share", [tail, 1 - tail])
    )
    return (
        leaf_counts.agg(
            count("*").alias("n_leaves"),
            (F.sum("n_hits") / F.sum("n_trials")).alias("accuracy"),
        )
        .withColumn("bounds", bounds.scalar())
        .selectExpr(
            "n_leaves",
            "accuracy",
            "bounds[0] AS lower_bound",
            "bounds[1] AS upper_bound",
        )
    )


def _filter_labelled_matches(matches: DataFrame) -> DataFrame:
    """Keep the matches whose product has a non-null ground-truth leaf."""
    return matches.filter(col("leaf").isNotNull())


def _counts_by_threshold(matches: DataFrame, by: str) -> DataFrame:
    """Count total, covered and correct covered matches for each value of ``by`` and each threshold."""
    histogram = matches.groupBy(by, score_percent().alias("score_pct")).agg(
        count(SCORE_COLUMN).alias("n"), count_if("is_correct").alias("n_right")
    )
    is_covered = col("score_pct") >= col("threshold_pct")
    return (
        histogram.withColumn(
            "threshold_pct", explode(sequence(lit(LOWEST_THRESHOLD_PCT), lit(100)))
        )
        .groupBy(by, "threshold_pct")
        .agg(
            F.sum("n").alias("n_matches"),
            F.sum(when(is_covered, col("n")).otherwise(0)).alias("n_covered"),
            F.sum(when(is_covered, col("n_right")).otherwise(0)).alias("n_correct"),
        )
    )
