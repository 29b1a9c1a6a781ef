"""Tests for fitted models, using a brute-force reference where the result is unique and holdout metrics otherwise."""

import re
from collections import Counter
from itertools import count

import numpy as np
import pytest

from shelfmark.cli import main
from shelfmark.learning import self_training
from shelfmark.learning.fine_tuning import TEMPERATURE, loss_gradient
from shelfmark.learning.naive_bayes import predict_departments
from shelfmark.learning.self_training import self_train
from shelfmark.operators.encoders import WordSequences, recurrent, normalise_rows
from shelfmark.operators.vector_sources import STORED_FEATURES
from shelfmark.operators.vectorise import vectoriser_for
from shelfmark.plans.holdout import holdout_pairs, is_correct
from shelfmark.queries import learning
from shelfmark.queries.inputs import holdout_inputs
from shelfmark.settings import THRESHOLD
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.scratch import materialise
from shelfmark.sources.text_model import TextModel
from shelfmark.taxonomy import MCH, SDM
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_tuples


def build_sdm_holdout(folder: str) -> tuple[list[dict], list[dict], dict[int, tuple]]:
    """Return the training rows, the test rows and each test product's best match."""
    train, test = brute_force.split(brute_force.load_products(folder, SDM)[0])
    return train, test, brute_force.ReferenceModel(folder).best(test, train)


def get_distinct_vectors(
    model: brute_force.ReferenceModel, rows: list[dict]
) -> dict[tuple, np.ndarray]:
    vectors = {(row["scan_cd"], row["text"]): model.vector(row["text"]) for row in rows}
    return {key: vector for key, vector in vectors.items() if vector is not None}


def test_self_training_matches_full_rematch_each_round(spark, folder):
    model, (labelled, unlabelled) = brute_force.ReferenceModel(
        folder
    ), brute_force.load_products(folder, MCH)
    catalogue, expected = brute_force.filed(labelled), []
    for round_no in count(1):
        matches = model.best(unlabelled, catalogue, THRESHOLD)
        if not matches:
            break
        expected += [
            (key, row["leaf"], round_no, row["scan_cd"], score)
            for key, (_, row, score) in matches.items()
        ]
        catalogue += [
            {**row, "leaf": matches[row["scan_cd"]][1]["leaf"]}
            for row in unlabelled
            if row["scan_cd"] in matches
        ]
        unlabelled = [row for row in unlabelled if row["scan_cd"] not in matches]
    columns = ("scan_cd", MCH.leaf, "round_no", "scan_cd_matched", "similarity_score")
    assert_same_rows(
        learning.self_training(spark, folder),
        [dict(zip(columns, row)) for row in expected],
    )


def test_self_training_propagates_labels_transitively_and_across_product_blocks(frame):
    features = [[np.cos(angle), np.sin(angle)] for angle in (0.4, 0.8, 2.0, 2.4, 1.6)]
    unlabelled_df = frame(
        scan_cd=[1, 2, 2, 3, 4], block=["a", "a", "b", "b", "a"], features=features
    )
    labelled_df = frame(scan_cd=[0], leaf=["tea"], block=["a"], features=[[1.0, 0.0]])
    assigned_df = self_train(
        unlabelled_df, labelled_df, STORED_FEATURES, THRESHOLD
    ).drop("similarity_score")
    assert collect_sorted_tuples(assigned_df) == [
        (1, "tea", 1, 0),
        (2, "tea", 2, 1),
        (3, "tea", 3, 2),
    ]


def test_projection_matches_svd(spark, folder):
    model = brute_force.ReferenceModel(folder)
    labelled_vectors, unlabelled_vectors = (
        get_distinct_vectors(model, rows)
        for rows in brute_force.load_products(folder, MCH)
    )
    mean = np.mean(list(labelled_vectors.values()), axis=0)
    components = np.linalg.svd(
        list(labelled_vectors.values()) - mean, full_matrices=False
    ).Vh[:16]
    components = np.array(
        [component * np.sign(max(component, key=abs)) for component in components]
    )
    expected = [
        {
            "scan_cd": key,
            "partial_desc": text,
            "projected": (components @ (vector - mean)).tolist(),
            "residual": float(
                np.linalg.norm(
                    (vector - mean) - components.T @ components @ (vector - mean)
                )
            ),
        }
        for (key, text), vector in unlabelled_vectors.items()
    ]
    assert_same_rows(learning.vector_projection(spark, folder), expected)


def test_unmatched_products_are_assigned_to_nearest_centroid(spark, folder):
    model, (labelled, unlabelled) = brute_force.ReferenceModel(
        folder
    ), brute_force.load_products(folder, SDM)
    matched = model.best(unlabelled, brute_force.filed(labelled), THRESHOLD)
    unmatched = get_distinct_vectors(
        model, [row for row in unlabelled if row["scan_cd"] not in matched]
    )
    actual = learning.unmatched_clusters(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(unmatched)

    vectors = np.array([unmatched[row[:2]] for row in actual])
    cluster_ids, assignments = np.unique(
        [row.cluster_id for row in actual], return_inverse=True
    )
    centroids = np.array(
        [
            vectors[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert set(cluster_ids) <= set(range(50)) and (
        len(cluster_ids) >= 45 or len(actual) < 500
    )
    assert [row.distance for row in actual] == pytest.approx(
        distances[np.arange(len(actual)), assignments], abs=1e-7
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95


def test_department_classifier_outperforms_majority_class_baseline(
    spark, large_sample_folder
):
    train, test = brute_force.split(
        brute_force.load_products(large_sample_folder, SDM)[0]
    )
    predictions = learning.department_classifier(spark, large_sample_folder).collect()
    predicted_departments = {row[:2]: row.pred_department for row in predictions}
    ((majority_class, _),) = Counter(row["root"] for row in train).most_common(1)
    labelled_test = [row for row in test if row["root"] is not None]
    n_errors = sum(
        predicted_departments[row["scan_cd"], row["text"]] != row["root"]
        for row in labelled_test
    )
    assert n_errors < sum(row["root"] != majority_class for row in labelled_test) / 10


def test_every_edge_case_text_gets_a_known_department(spark, odd_folder):
    train, test, _ = build_sdm_holdout(odd_folder)
    actual = learning.department_classifier(spark, odd_folder).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        {(row["scan_cd"], row["text"]) for row in test}
    )
    assert {row.pred_department for row in actual} <= {row["root"] for row in train} - {
        None
    }
    assert all(0 < row.probability <= 1 for row in actual)
    predictions = {
        ((text or "").lower(), department, probability)
        for _, text, department, probability in actual
    }
    assert len(predictions) == len({text for text, *_ in predictions})


def test_classifier_returns_probability_one_for_single_class_and_nulls_without_labels(
    frame, vectoriser
):
    test_df = frame(scan_cd=[1], text=["soap"])
    train_df = frame(root=["drinks", None], text=["tea", "soap"])
    assert collect_sorted_tuples(
        predict_departments(test_df, train_df, vectoriser.model)
    ) == [(1, "soap", "drinks", 1.0)]
    untrained_df = predict_departments(
        test_df, train_df.where("root IS NULL"), vectoriser.model
    )
    assert collect_sorted_tuples(untrained_df) == [(1, "soap", None, None)]


def test_confidence_is_attached_to_the_best_match(spark, odd_folder):
    *_, best_matches = build_sdm_holdout(odd_folder)
    actual = learning.match_confidence(spark, odd_folder).collect()
    assert {row.scan_cd: row[1:4] for row in actual} == {
        key: (query["leaf"], match["leaf"], pytest.approx(score))
        for key, (query, match, score) in best_matches.items()
    }
    assert all(0 <= row.confidence <= 1 for row in actual)


def test_confidence_is_calibrated_and_informative(spark, large_sample_folder):
    predictions = (
        learning.match_confidence(spark, large_sample_folder)
        .toPandas()
        .dropna(subset="label_sdm")
    )
    correct_mask = predictions.label_sdm == predictions.pred_sdm
    assert predictions.confidence.mean() == pytest.approx(correct_mask.mean(), abs=0.03)
    assert (
        (predictions.confidence - correct_mask) ** 2
    ).mean() < 0.9 * correct_mask.var(ddof=0)


def test_reranker_selects_valid_candidate_for_every_edge_case_product(
    spark, odd_folder
):
    train, test, best_matches = build_sdm_holdout(odd_folder)
    pairs = brute_force.ReferenceModel(odd_folder).pairs(test, train)
    actual = collect_sorted_tuples(learning.candidate_reranker(spark, odd_folder))
    assert [key for key, *_ in actual] == sorted(best_matches)
    assert set(actual) <= {
        (query["scan_cd"], match["scan_cd"], match["leaf"]) for query, match, _ in pairs
    }


def test_reranker_outperforms_top_score_baseline(spark, large_sample_folder):
    _, test, best_matches = build_sdm_holdout(large_sample_folder)
    ground_truth = {(row["scan_cd"], row["leaf"]) for row in test}
    predictions = {
        (row.scan_cd, row.pred_sdm)
        for row in learning.candidate_reranker(spark, large_sample_folder).collect()
    }
    assert len(predictions & ground_truth) > 1.02 * len(
        {(key, match["leaf"]) for key, (_, match, _) in best_matches.items()}
        & ground_truth
    )


def test_every_frequent_lemma_gets_a_vector(spark, odd_folder):
    model, (labelled, unlabelled) = brute_force.ReferenceModel(
        odd_folder
    ), brute_force.load_products(odd_folder, SDM, "full")
    counts = Counter(
        lemma for row in labelled + unlabelled for lemma in model.lemmas(row["text"])
    )
    actual = learning.catalogue_word_vectors(spark, odd_folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (lemma, n) for lemma, n in counts.items() if n >= 5
    )
    assert all(
        len(row.embedding) == 64 and np.linalg.norm(row.embedding) == pytest.approx(1)
        for row in actual
    )


def test_learned_word_vectors_cluster_by_department(spark, large_sample_folder):
    model = brute_force.ReferenceModel(large_sample_folder)
    department_counts = {}
    for row in brute_force.load_products(large_sample_folder, SDM, "full")[0]:
        for lemma in model.lemmas(row["text"]) if row["root"] else []:
            department_counts.setdefault(lemma, Counter())[row["root"]] += 1
    dominant_departments = {
        lemma: max(counts, key=counts.get)
        for lemma, counts in department_counts.items()
        if counts.total() >= 10 and max(counts.values()) >= 0.9 * counts.total()
    }
    embeddings = {
        row.lemma: row.embedding
        for row in learning.catalogue_word_vectors(spark, large_sample_folder).collect()
    }
    vectors = np.array([embeddings[lemma] for lemma in dominant_departments])
    departments = np.array(list(dominant_departments.values()))
    neighbours = (vectors @ vectors.T - 2 * np.eye(len(dominant_departments))).argmax(
        axis=1
    )
    assert (departments[neighbours] == departments).mean() >= 0.85


def test_fine_tuning_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sequences = WordSequences(
        rng.normal(size=(6, 3)), rng.integers(0, 6, 9), np.array([1, 3, 0, 5])
    )
    positives, negatives = (normalise_rows(rng.normal(size=(4, 3))) for _ in range(2))
    weights, direction = rng.normal(0, 0.5, (2, 2, 3, 3))

    def loss(matrices: np.ndarray) -> float:
        vectors = normalise_rows(
            sequences.encode(lambda words: recurrent(words, *matrices))
        )
        positive_scores = (vectors * positives).sum(axis=1)
        negative_scores = (vectors * negatives).sum(axis=1)
        return np.logaddexp(0, (negative_scores - positive_scores) / TEMPERATURE).sum()

    numerical_derivative = (
        loss(weights + 1e-6 * direction) - loss(weights - 1e-6 * direction)
    ) / 2e-6
    assert (
        loss_gradient(sequences, positives, negatives, weights) * direction
    ).sum() == pytest.approx(numerical_derivative, rel=1e-6)


def test_fine_tuning_handles_edge_case_rows(spark, odd_folder):
    metrics = {
        row.model: row
        for row in learning.encoder_fine_tuning(spark, odd_folder).collect()
    }
    assert (
        metrics["fine_tuned"].n_covered
        == metrics["pretrained"].n_covered
        == len(build_sdm_holdout(odd_folder)[2])
    )
    assert 0 < metrics["fine_tuned"].mean_right_score <= 1


def test_fine_tuning_widens_score_margin_and_saves_a_usable_model(
    spark, large_sample_folder, odd_folder, tmp_path
):
    def compute_score_margin(model: TextModel) -> float:
        pairs_df = holdout_pairs(
            split.test.dropna(subset=["leaf"]), split.train, vectoriser_for(model)
        )
        mean_scores = dict(
            pairs_df.groupBy(is_correct()).avg("similarity_score").collect()
        )
        return mean_scores[True] - mean_scores[False]

    options = [
        "--input",
        large_sample_folder,
        "--model-output",
        str(tmp_path),
        "--refresh-date",
        "2025-02-01",
    ]
    main(["query", "encoder_fine_tuning", *options, "--output", f"{tmp_path}/report"])
    tuned, pretrained = sorted(spark.read.parquet(f"{tmp_path}/report").collect())
    assert (
        tuned.model_path
        == f"{tmp_path}/archive/sdm/tuned_model_elmo_partial/refresh_date=2025-02-01"
    )
    assert (
        tuned.mean_right_score - tuned.mean_wrong_score
        > pretrained.mean_right_score - pretrained.mean_wrong_score
    )
    assert tuned.accuracy >= pretrained.accuracy
    split, pretrained_vectoriser = holdout_inputs(
        spark, large_sample_folder, SDM, "elmo"
    )
    assert (
        compute_score_margin(TextModel.load(spark, tuned.model_path))
        > compute_score_margin(pretrained_vectoriser.model) + 0.01
    )

    main(
        [
            "refresh",
            "sdm",
            "--input",
            odd_folder,
            "--model",
            tuned.model_path,
            "--output",
            str(tmp_path),
        ]
    )
    assert Outputs.under(spark, str(tmp_path)).log(SDM).first().embed_type == "elmo"


def test_later_self_training_rounds_materialise_only_new_assignments(
    spark, frame, monkeypatch
):
    def materialise_spy(df, purpose):
        materialised_df = materialise(df, purpose)
        row_counts.append(materialised_df.count())
        return materialised_df

    def make_products_at_angles(keys: list[int], degrees: list[int], **columns: list):
        features = [[np.cos(angle), np.sin(angle)] for angle in np.radians(degrees)]
        return frame(
            scan_cd=keys, block=["a"] * len(keys), features=features, **columns
        )

    row_counts = []
    monkeypatch.setattr(self_training, "materialise", materialise_spy)
    unlabelled_df = make_products_at_angles(list(range(1, 51)), [20, 40, *[180] * 48])
    labelled_df = make_products_at_angles([99], [0], leaf=["x"])
    actual = self_train(unlabelled_df, labelled_df, STORED_FEATURES, 0.9).collect()
    assert sorted(row[:4] for row in actual) == [(1, "x", 1, 99), (2, "x", 2, 1)]
    assert max(row_counts) == 1


def test_learned_abbreviations_increase_correct_matches_above_threshold(
    spark, large_sample_folder
):
    metrics = {
        row.model: row
        for row in learning.abbreviation_gain(spark, large_sample_folder).collect()
    }
    assert metrics["extended"].n_correct > metrics["pretrained"].n_correct


def test_abbreviations_are_learned_from_training_set_only(spark, odd_folder):
    model, (train, test, _), support = (
        brute_force.ReferenceModel(odd_folder),
        build_sdm_holdout(odd_folder),
        {},
    )
    for row in train:
        for abbreviation in set(
            model.lemmas(row["scan_desc"]) + model.lemmas(row["test_text"])
        ) - set(model.words):
            for word in set(model.lemmas(row["text"])) & set(model.words):
                if re.match(".*".join(abbreviation), word):
                    support.setdefault((abbreviation, word), set()).add(row["scan_cd"])
    for (abbreviation, word), keys in sorted(
        support.items(), key=lambda entry: (-len(entry[1]), entry[0])
    ):
        if len(keys) >= 2:
            model.forms.setdefault(abbreviation, word)
    outcomes = [
        query["leaf"] == match["leaf"]
        for query, match, _ in model.best(test, train, THRESHOLD).values()
    ]
    actual = (
        learning.abbreviation_gain(spark, odd_folder)
        .where("model = 'extended'")
        .first()
    )
    assert model.forms["grn"] == "green"
    assert (actual.n_covered, actual.n_correct) == (len(outcomes), sum(outcomes))
