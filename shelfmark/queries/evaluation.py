"""Queries that evaluate match quality on held-out products."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfmark.concurrency import run_in_parallel
from shelfmark.functions.scores import SCORE_COLUMN
from shelfmark.operators.encoders import ENCODERS
from shelfmark.operators.grouping import union_all
from shelfmark.operators.split import Split
from shelfmark.operators.vectorise import vectoriser_for
from shelfmark.plans import blocking, evaluation, experiments, holdout
from shelfmark.queries.inputs import (
    holdout_inputs,
    read_model,
    read_products,
    read_vectoriser,
    threshold,
)
from shelfmark.settings import PRESETS, preset
from shelfmark.taxonomy import DESC_TYPES, MCH, PATH, SDM, TAXONOMIES, Taxonomy

PAIR_COLUMNS = ("scan_cd", "scan_cd_matched", "leaf", "leaf_matched", SCORE_COLUMN)


def holdout_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sdm holdout/training row pairs that meet the threshold, with the actual and predicted leaf."""
    split, vectoriser = holdout_inputs(spark, folder, SDM)
    pairs = holdout.holdout_pairs(split.test, split.train, vectoriser, threshold(spark))
    return holdout.with_label_names(pairs.select(*PAIR_COLUMNS), SDM)


def holdout_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return each held-out mch product's best match and whether the predicted leaf is correct."""
    return holdout.with_label_names(
        _matches(spark, folder, MCH).select(*PAIR_COLUMNS, "is_correct"), MCH
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sdm coverage/accuracy trade-off at every threshold from 0.50 to 1.00."""
    split, vectoriser = holdout_inputs(spark, folder, SDM)
    return evaluation.threshold_sweep(
        holdout.holdout_matches(split.test, split.train, vectoriser), split.test
    )


def threshold_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lowest threshold that achieves 90% precision for each predicted sdm department."""
    tie_breakers = ["scan_cd_matched", "leaf_matched", "leaf", "root_matched"]
    matches = _matches(spark, folder, SDM, levels=["leaf", "root"], ties=tie_breakers)
    thresholds = evaluation.lowest_safe_thresholds(matches, "root_matched")
    return thresholds.withColumnRenamed("root_matched", SDM.levels["root"])


def accuracy_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute best-match accuracy at each of the four mch levels."""
    return evaluation.accuracy_by_level(_matches(spark, folder, MCH, levels=PATH), MCH)


def accuracy_by_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sdm accuracy on pack-size variants of training products with accuracy on unseen products."""
    return experiments.accuracy_by_novelty(*holdout_inputs(spark, folder, SDM))


def leaf_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for each mch leaf."""
    return MCH.with_stored_names(
        evaluation.leaf_precision_recall(_matches(spark, folder, MCH))
    )


def leaf_confusions(spark: SparkSession, folder: str) -> DataFrame:
    """Count misclassifications for each pair of actual and predicted sdm leaves."""
    return holdout.with_label_names(
        evaluation.leaf_confusions(_matches(spark, folder, SDM)), SDM
    )


def accuracy_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mch accuracy with a 95% confidence interval, to distinguish real changes between runs from noise."""
    return evaluation.accuracy_interval(_matches(spark, folder, MCH))


def score_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC AUC of the best-match score as a predictor of a correct match, for each taxonomy."""
    vectoriser = read_vectoriser(spark, folder)
    return _report_per_taxonomy(
        spark,
        folder,
        lambda split: evaluation.roc_auc(
            holdout.holdout_matches(split.test, split.train, vectoriser)
        ),
    )


def blocking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the reduction in candidate pairs and the loss of recall caused by blocking, for each taxonomy."""
    return _report_per_taxonomy(spark, folder, blocking.blocking_quality)


def settings_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the accuracy a run would log for all twelve combinations of taxonomy, description and embedding type."""
    inputs = [
        read_products(spark, folder, taxonomy, desc_type)
        for taxonomy in TAXONOMIES
        for desc_type in DESC_TYPES
    ]
    model = read_model(spark, folder, "bert")
    vectorisers = run_in_parallel(
        spark,
        [partial(vectoriser_for, model.using(embed_type)) for embed_type in ENCODERS],
    )
    thresholds = {name: preset(name).threshold for name in PRESETS}
    report = experiments.compare_settings(
        inputs, dict(zip(ENCODERS, vectorisers)), thresholds
    )
    return report.withColumnRenamed("accuracy", "test_auc")


def cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mch accuracy on each of ten folds, to show how sensitive it is to the split."""
    return experiments.cross_validate(
        read_products(spark, folder, MCH).filed, read_vectoriser(spark, folder)
    )


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sdm coverage and accuracy at increasing training set sizes, to show whether more labels would help."""
    return experiments.learning_curve(
        *holdout_inputs(spark, folder, SDM), threshold(spark)
    )


def _matches(
    spark: SparkSession, folder: str, taxonomy: Taxonomy, **options
) -> DataFrame:
    split, vectoriser = holdout_inputs(spark, folder, taxonomy)
    return holdout.holdout_matches(split.test, split.train, vectoriser, **options)


def _report_per_taxonomy(
    spark: SparkSession, folder: str, report: Callable[[Split], DataFrame]
) -> DataFrame:
    def build_report(taxonomy: Taxonomy) -> DataFrame:
        split = Split(read_products(spark, folder, taxonomy).labelled)
        return report(split).select(lit(taxonomy.name).alias("taxonomy"), "*")

    return union_all(
        run_in_parallel(
            spark, [partial(build_report, taxonomy) for taxonomy in TAXONOMIES]
        )
    )
