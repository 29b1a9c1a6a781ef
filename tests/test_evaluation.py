"""Tests for evaluations that cannot be expressed in SQL, checked against a brute-force reference."""

from itertools import product

import numpy as np

from shelfmark.operators.encoders import ENCODERS
from shelfmark.queries.evaluation import accuracy_interval, settings_comparison
from shelfmark.settings import THRESHOLD
from shelfmark.taxonomy import DESC_TYPES, MCH, SDM, TAXONOMIES
from tests import brute_force
from tests.compare import assert_same_rows


def test_settings_comparison_matches_brute_force_for_all_combinations(spark, folder):
    models = {
        embed_type: brute_force.ReferenceModel(folder, embed_type)
        for embed_type in ENCODERS
    }
    expected = []
    for taxonomy, desc_type, embed_type in product(TAXONOMIES, DESC_TYPES, ENCODERS):
        train, test = brute_force.split(
            brute_force.load_products(folder, taxonomy, desc_type)[0]
        )
        matches = (
            models[embed_type]
            .best(test, train, THRESHOLD if taxonomy is SDM else -1)
            .values()
        )
        n_correct = sum(query["leaf"] == match["leaf"] for query, match, _ in matches)
        expected.append(
            {
                "run_model_type": taxonomy.name,
                "desc_type": desc_type,
                "embed_type": embed_type,
                "n_test": len({row["scan_cd"] for row in test}),
                "n_covered": len(matches),
                "n_correct": n_correct,
                "test_auc": n_correct / len(matches),
            }
        )
    assert_same_rows(settings_comparison(spark, folder), expected)


def test_accuracy_interval_matches_cluster_bootstrap_by_leaf(spark, folder):
    train, test = brute_force.split(brute_force.load_products(folder, MCH)[0])
    outcomes_by_leaf = {}
    for query, match, _ in (
        brute_force.ReferenceModel(folder).best(test, train).values()
    ):
        if query["leaf"] is not None:
            outcomes_by_leaf.setdefault(query["leaf"], []).append(
                query["leaf"] == match["leaf"]
            )
    hits, trials = np.array(
        [(sum(outcomes), len(outcomes)) for outcomes in outcomes_by_leaf.values()]
    ).T
    sample_indices = np.random.default_rng(0).integers(
        0, len(outcomes_by_leaf), (50_000, len(outcomes_by_leaf))
    )
    percentiles = np.percentile(
        hits[sample_indices].sum(axis=1) / trials[sample_indices].sum(axis=1),
        [1, 4, 96, 99],
    )

    actual = accuracy_interval(spark, folder).first()
    assert (actual.n_leaves, actual.accuracy) == (
        len(outcomes_by_leaf),
        hits.sum() / trials.sum(),
    )
    assert percentiles[0] <= actual.lower_bound <= percentiles[1]
    assert percentiles[2] <= actual.upper_bound <= percentiles[3]
