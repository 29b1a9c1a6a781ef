"""Tests for description vectorisation with the broadcast and join strategies."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from shelfmark.learning.transformer import DescriptionVectoriser
from shelfmark.limits import BROADCAST_BYTES
from shelfmark.operators.encoders import ENCODERS
from shelfmark.operators.network import NetworkVectoriser
from shelfmark.operators.vectorise import (
    BroadcastVectoriser,
    JoinVectoriser,
    vectoriser_for,
)
from shelfmark.queries import (
    assignment,
    assignment_sql,
    learning,
    learning_sql,
    runs,
    runs_sql,
)
from shelfmark.queries.inputs import read_dictionary, read_model
from shelfmark.queries.text import attention_vectors
from shelfmark.sources.pretrained import (
    default_stop_words,
    read_lemma_list,
    read_word_vectors,
)
from shelfmark.sources.text_model import TextModel
from shelfmark.taxonomy import MCH
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)
from tests.odd_catalogue import PRODUCT_TYPES, EDGE_CASE_TEXTS, PRODUCT_ATTRIBUTES

LONG_TEXT = " ".join(
    random.Random(0).choices(
        [*PRODUCT_TYPES, *PRODUCT_ATTRIBUTES, "grn", "for"], k=3000
    )
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "green tea",
    "tea green",
    "green tea",
    "dried batteries",
    LONG_TEXT,
    LONG_TEXT + " soap",
]


def expected_features(
    model: brute_force.ReferenceModel, text: str | None
) -> list[float] | None:
    return None if model.vector(text) is None else model.vector(text).tolist()


@pytest.mark.parametrize("strategy", [BroadcastVectoriser, JoinVectoriser])
@pytest.mark.parametrize("embed_type", ENCODERS)
def test_edge_case_and_long_text_vectors_match_reference(
    spark, frame, odd_folder, embed_type, strategy
):
    model = brute_force.ReferenceModel(odd_folder, embed_type)
    actual_df = strategy(read_model(spark, odd_folder, embed_type)).vectorise(
        frame(text=TEXTS), keep_all=True
    )
    assert_same_rows(
        actual_df,
        [{"text": text, "features": expected_features(model, text)} for text in TEXTS],
    )


def test_attention_vectors_match_reference_for_full_table(spark, folder):
    model, (_, unlabelled) = brute_force.ReferenceModel(
        folder, "bert"
    ), brute_force.load_products(folder, MCH, "full")
    expected = [
        {"scan_cd": key, "full_desc": text, "features": features}
        for key, text in {(row["scan_cd"], row["text"]) for row in unlabelled}
        if (features := expected_features(model, text))
    ]
    assert_same_rows(attention_vectors(spark, folder), expected)


def test_broadcast_vectoriser_uses_single_udf_pass_without_shuffle(frame, vectoriser):
    plan = get_physical_plan(vectoriser.vectorise(frame(text=TEXTS)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_model_over_broadcast_limit_uses_join_vectoriser(vectoriser, configure):
    assert isinstance(vectoriser_for(vectoriser.model), BroadcastVectoriser)
    configure(BROADCAST_BYTES.key, 500)
    assert isinstance(vectoriser_for(vectoriser.model), JoinVectoriser)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(runs.sdm_refresh, runs_sql.SDM_REFRESH, id="refresh"),
        pytest.param(
            assignment.match_explanation,
            assignment_sql.MATCH_EXPLANATION,
            id="explanation",
        ),
        pytest.param(
            learning.centroid_classifier,
            learning_sql.CENTROID_CLASSIFIER,
            id="centroids",
        ),
        pytest.param(learning.tfidf_match, learning_sql.TFIDF_MATCH, id="tfidf"),
    ],
)
def test_queries_match_sql_with_broadcast_disabled(
    spark, odd_folder, configure, query, statement
):
    configure(BROADCAST_BYTES.key, 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(query(spark, odd_folder), run_sql(odd_folder, statement))


def test_custom_network_receives_lemmas_in_text_order(spark, frame, odd_folder):
    def load_network():
        return lambda texts: np.array(
            [[text.find("tea"), len(text)] for text in texts], dtype=float
        )

    network = NetworkVectoriser(read_dictionary(spark, odd_folder), load_network)
    actual_df = network.vectorise(
        frame(text=["The GRN teas", "teas for grn", "for the", None]), ["pooled"]
    )
    assert collect_sorted_tuples(actual_df) == [
        ("The GRN teas", [4, 7]),
        ("teas for grn", [0, 7]),
    ]


def test_model_save_overwrites_existing_model_and_preserves_settings(
    spark, frame, odd_folder, tmp_path
):
    model = read_model(spark, odd_folder, "bert", norm_p=1)
    model.using("word").save(str(tmp_path))
    model.save(str(tmp_path))
    loaded = TextModel.load(spark, str(tmp_path))
    assert_same_rows(
        *(
            vectoriser_for(text_model).vectorise(frame(text=TEXTS))
            for text_model in (loaded, model)
        )
    )
    with pytest.raises(ValueError, match="from which it is being read"):
        loaded.save(str(tmp_path))


def test_rejects_model_with_missing_encoder_weights(
    spark, frame, odd_folder, vectoriser
):
    with pytest.raises(ValueError, match="needs encoder_weights"):
        vectoriser.model.using("elmo")
    model = read_model(spark, odd_folder, "elmo")
    forward_only_model = replace(
        model, encoder_weights=model.encoder_weights.filter("matrix_name = 'forward'")
    )
    with pytest.raises(ValueError, match="one 8 x 8 matrix"):
        vectoriser_for(forward_only_model).vectorise(frame(text=["tea"]))


def test_builds_model_from_pretrained_file_formats(spark, frame, tmp_path):
    (tmp_path / "lemmas.txt").write_text(
        "Dry\t->\tdried\tDRIES\nleave -> leaves\nleaf -> leaves, leafs\nno arrow\n"
    )
    (tmp_path / "vectors.txt").write_text(
        "5 2\ndry 3 0 \nleaf 0 4.0\ndon 9 9\nLeaf 1 1\n, 1 1\n"
    )
    lemma_forms = read_lemma_list(spark, str(tmp_path / "lemmas.txt"))
    word_vectors = read_word_vectors(spark, str(tmp_path / "vectors.txt"))
    assert collect_sorted_tuples(lemma_forms) == [
        ("dried", "dry"),
        ("dries", "dry"),
        ("leafs", "leaf"),
        ("leaves", "leaf"),
    ]
    expected = {",": [1, 1], "don": [9, 9], "dry": [3, 0], "leaf": [0, 4]}
    assert collect_sorted_tuples(word_vectors) == [
        (token, vector, token) for token, vector in expected.items()
    ]
    vectoriser = vectoriser_for(
        TextModel(default_stop_words(spark), lemma_forms, word_vectors)
    )
    assert vectoriser.vectorise(
        frame(text=["Don't crush the dried leaves"])
    ).first().features == [0.6, 0.8]


def test_mllib_stage_round_trips_and_preserves_other_columns(
    frame, odd_folder, vectoriser, tmp_path
):
    vectoriser.model.save(f"{tmp_path}/model")
    stage = DescriptionVectoriser(
        modelPath=f"{tmp_path}/model", inputCol="name", outputCol="vector"
    )
    PipelineModel([stage]).save(f"{tmp_path}/stages")
    input_df = frame(name=["Green Teas", "12"], text=["kept", "dropped"])
    (row,) = PipelineModel.load(f"{tmp_path}/stages").transform(input_df).collect()
    assert row.text == "kept"
    assert row.vector.toArray() == pytest.approx(
        brute_force.ReferenceModel(odd_folder).vector("green tea")
    )
