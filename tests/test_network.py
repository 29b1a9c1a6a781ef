"""Tests for ONNX vectorisation, comparing a small model with the equivalent reference attention encoder."""

import shutil

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from shelfmark.cli import main
from shelfmark.operators.network import NetworkVectoriser, distribute_onnx_model
from shelfmark.operators.vectorise import vectoriser_for
from shelfmark.queries.inputs import read_dictionary
from shelfmark.queries.text import pretrained_network_vectors
from shelfmark.settings import preset
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.text_model import DICTIONARY_TABLES, TextModel
from shelfmark.taxonomy import SDM
from tests import brute_force
from tests.small_networks import build_attention_model, write_network

TOKENS = ["[UNK]", "[CLS]", "tea", "soap"]


@pytest.fixture
def counting_network(tmp_path) -> str:
    """Write an ONNX model whose pooled output is the relative frequency of each of the TOKENS in its input."""
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(TOKENS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    zero_weights = dict.fromkeys(["query", "key", "value"], np.zeros((4, 4)))
    (tmp_path / "model.onnx").write_bytes(
        build_attention_model(np.eye(4), zero_weights)
    )
    return str(tmp_path)


def test_cli_vectorises_all_descriptions_from_product_and_dictionary_tables(
    spark, folder, tmp_path
):
    model, (labelled, unlabelled) = brute_force.ReferenceModel(
        folder, "bert"
    ), brute_force.load_products(folder, SDM)
    texts = {
        (row["scan_cd"], row.get(role))
        for row in labelled + unlabelled
        for role in ("text", "test_text")
    }
    for name in (*SDM.product_tables, *DICTIONARY_TABLES):
        shutil.copy(f"{folder}/{name}.parquet", tmp_path)
    network = write_network(tmp_path, model.pieces | model.words, model.weights)
    main(
        [
            "query",
            "pretrained_network_vectors",
            "--input",
            network,
            "--network",
            network,
            "--output",
            f"{network}/o",
        ]
    )
    actual = spark.read.parquet(f"{network}/o").collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (key, text) for key, text in texts if model.lemmas(text)
    )
    # The encoders split out-of-vocabulary words into different subwords, so compare only in-vocabulary texts.
    rows = [
        row
        for row in actual
        if set(model.lemmas(row.partial_desc)) <= model.words.keys()
    ]
    # These two word vectors cancel exactly, which in float32 leaves noise with an arbitrary direction.
    rows = [row for row in rows if row.partial_desc != "plus minus"]
    assert len(rows) > len(actual) / 4
    assert np.allclose(
        [row.features for row in rows],
        [model.vector(row.partial_desc) for row in rows],
        atol=1e-5,
    )


def test_query_requires_network_option(spark, odd_folder):
    with pytest.raises(ValueError, match="--network"):
        pretrained_network_vectors(spark, odd_folder)


def test_long_text_is_windowed_without_truncation(
    spark, frame, odd_folder, counting_network
):
    network = NetworkVectoriser(
        read_dictionary(spark, odd_folder),
        distribute_onnx_model(spark, counting_network, window=5),
    )
    actual = network.vectorise(frame(text=["tea " * 12 + "soap"]), ["pooled"]).first()
    assert actual.pooled == pytest.approx([0, 4 / 17, 12 / 17, 1 / 17])


def test_refresh_uses_and_archives_onnx_model(
    spark, frame, odd_folder, counting_network, tmp_path
):
    settings = preset("sdm", embed_type="onnx")
    root = f"{tmp_path}/out"
    network_options = [
        "--embed-type",
        "onnx",
        "--network",
        counting_network,
        "--refresh-date",
        settings.refresh_date,
    ]
    main(["refresh", "sdm", "--input", odd_folder, "--output", root, *network_options])
    outputs = Outputs.under(spark, root)
    assert (
        outputs.log(SDM).first().embed_type == "onnx"
        and not outputs.published(SDM).isEmpty()
    )
    archived_vectoriser = vectoriser_for(
        TextModel.load(spark, outputs.model_path(settings))
    )
    assert archived_vectoriser.vectorise(
        frame(text=["Teas"]), ["pooled"]
    ).first().pooled == [0, 0.5, 0.5, 0]
