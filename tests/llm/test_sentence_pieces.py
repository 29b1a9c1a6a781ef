"""Tests that encoding and decoding match the sentencepiece library."""

import hashlib
import os
import random
from pathlib import Path

import pytest
import sentencepiece

from shelfmark.llm import queries
from shelfmark.llm.inputs import TOKENIZER_MODEL_FILE
from shelfmark.llm.piece_model import PieceModel
from shelfmark.llm.sentence_pieces import decode, with_pieces
from tests.compare import rows_of, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, load_sample_documents

FRAGMENTS = [*" ▁ae=-.7\r\né🌿\U0010ffff", "  ", "the", "ing", ");", "<s>"]


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_MODEL_FILE)
    )


def test_matches_sentencepiece_on_edge_case_random_and_long_texts(
    documents, piece_model, library
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)),
        *(
            library.decode(rng.choices(range(259, 32_000), k=12)).replace(" ", "", 9)
            for _ in range(2000)
        ),
        *(
            symbol * n
            for symbol in (" ", "a", "=", "ab")
            for n in (*range(40), 255, 256, 257, 5000)
        ),
        prose(0, 200_000),
    ]
    docs = documents(texts, doc_id=[None] * len(texts), ids=["replaced"] * len(texts))
    for row in rows_of(with_pieces(docs, piece_model)):
        ids = library.encode(row["text"] or "")
        assert (row["ids"], row["n_tokens"], row["decoded"]) == (
            ids,
            len(ids),
            library.decode(ids),
        )
    assert with_pieces(documents([]), piece_model).collect() == []


def test_decode_matches_sentencepiece_on_arbitrary_ids(frame, piece_model, library):
    rng = random.Random(0)
    edge_case_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        28708,
        *(3 + byte for byte in b"\xe2\x96\x81\xc3\xed\xa0\xfe\xff"),
    ]
    id_sequences = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(3000)]
    actual = (
        frame(ids=[*id_sequences, None, [None, 264]])
        .select(decode("ids", piece_model))
        .collect()
    )
    assert [row[0] for row in actual] == [*map(library.decode, id_sequences), "", "a"]


def test_round_trip_query_hashes_full_texts(spark, sample_folder, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"])
        hash_inputs = (",".join(map(str, ids)), library.decode(ids))
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    expected = sorted(map(build_expected_row, load_sample_documents(sample_folder)))
    assert (
        collect_sorted_tuples(queries.piece_round_trip(spark, sample_folder))
        == expected
    )


def test_rejects_non_bpe_model(tmp_path):
    # A synthetic model with the single piece "a" and default settings, which imply a unigram model.
    (tmp_path / "unigram.model").write_bytes(b"\x0a\x03\x0a\x01a")
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel.read(tmp_path / "unigram.model")
