"""Tests for the language identifier on held-out documents, and for its components against reference implementations."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.limits import BROADCAST_BYTES
from shelfmark.llm import language_id, queries
from shelfmark.llm.ftrl import FtrlOptimiser, SparseRows, fit_temperature, softmax
from shelfmark.llm.language_id import (
    NgramFeaturiser,
    LanguageIdentifier,
    TrainingConfig,
)
from tests.compare import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, load_sample_documents

SYLLABLES = {"aa": "ta ne ri so", "bb": "zü wö chä ta", "cc": "да не ри со"}


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_folder):
    labels = {
        row["doc_id"]: row["lang"] for row in load_sample_documents(sample_folder)
    }
    rows = rows_of(queries.language_predictions(spark, sample_folder))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    correct, scores = np.array(
        [
            (r["lang_pred"] == labels[r["doc_id"]], r["score"])
            for r in rows
            if r["held_out"]
        ]
    ).T
    assert correct.mean() >= 0.99 and scores.mean() == pytest.approx(
        correct.mean(), abs=0.03
    )


def test_sharded_fit_is_deterministic_and_handles_edge_cases(documents, monkeypatch):
    monkeypatch.setattr(language_id, "SHARD_CHARS", 5_000)
    rows = [
        (lang, prose(seed, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    rows += [rows[0]] * 100 + [(None, prose(0)), ("dd", None), ("dd", "1 2 3")]
    docs_df = documents(
        [text for _, text in rows],
        lang=[lang for lang, _ in rows],
        draw=[0] * len(rows),
    )
    config = TrainingConfig(sample_size=120, epochs=2)
    model, refit_model = (
        LanguageIdentifier.fit(df, config) for df in (docs_df, docs_df.repartition(3))
    )
    assert model.languages == list(SYLLABLES)
    assert (
        np.array_equal(model.weights, refit_model.weights)
        and model.temperature == refit_model.temperature != 1
    )

    mixed_language_text = prose(0, 2_000, SYLLABLES["aa"]) + prose(
        0, 200_000, SYLLABLES["cc"]
    )
    texts = [None, "", "12 🌿 !", "ZÜWÖ CHÄZÜ", "ZÜWÖ CHÄZÜ", mixed_language_text]
    predictions = model.predict(
        documents(texts, doc_id=[None] * 6, lang=["aa"] * 6, score=["x"] * 6)
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "bb",
        "bb",
        "cc",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 < row.score <= 1
        for row in predictions
    )
    assert model.predict(documents([])).collect() == []


def test_handles_empty_training_set_and_tied_scores(documents):
    docs_df = documents(["some words"])
    assert LanguageIdentifier.fit(documents([])).predict(docs_df).first()[-2:] == (
        "und",
        0,
    )
    tied_model = LanguageIdentifier(
        ["aa", "bb"],
        NgramFeaturiser(3, 8, np.ones(256, np.float32)),
        np.zeros((256, 2)),
    )
    assert tied_model.predict(docs_df).first()[-2:] == ("aa", 0.5)


def test_fit_raises_when_model_exceeds_broadcast_limit(documents, configure):
    configure(BROADCAST_BYTES.key, 2**20)
    with pytest.raises(ValueError, match="feature_bits"):
        LanguageIdentifier.fit(documents(["one", "two"], lang=["aa", "bb"]))


def test_featuriser_counts_character_ngrams():
    texts = [
        text for text in [*EDGE_CASE_TEXTS, "Abab, ABAB"] if "İ" not in (text or "")
    ]
    for text, (_, counts) in zip(
        texts, NgramFeaturiser(3, 28).counts(pa.array(texts)).each(), strict=True
    ):
        normalised = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text or ''} ".lower())
        ngrams = Counter(
            normalised[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalised) - n + 1)
        )
        assert sorted(counts) == sorted(ngrams.values())


def test_unregularised_ftrl_matches_adagrad_and_l1_zeroes_noise_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 6))
    labels = features[:, :3].argmax(axis=1)
    rows = SparseRows(np.tile(np.arange(6), 300), features.ravel(), np.full(300, 6))

    def fit_weights(**penalties: float) -> np.ndarray:
        optimiser = FtrlOptimiser(alpha=0.5, beta=1, **penalties)
        state = np.zeros((6, 2, 3))
        optimiser.learn(state, rows, labels)
        return optimiser.weights(state)

    weights, squared_gradient_sum = np.zeros((2, 6, 3))
    for values, label in zip(features, labels):
        gradient = np.outer(values, softmax(values @ weights) - np.eye(3)[label])
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / (1 + np.sqrt(squared_gradient_sum))
    assert np.allclose(fit_weights(l1=0, l2=0), weights)
    sparse_weights = fit_weights(l1=10, l2=0)
    assert not sparse_weights[3:].any() and (np.diag(sparse_weights) > 0).all()
    assert np.linalg.norm(fit_weights(l1=0, l2=20)) < np.linalg.norm(weights)


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (20_000, 4))
    labels = (logits / 2.5 + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(2.5, rel=0.03)
