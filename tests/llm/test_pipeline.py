"""End-to-end tests for the corpus pipeline stages."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfmark.llm.inputs import PSEUDONYM_SECRET_CONF
from shelfmark.llm.sentence_pieces import decode
from shelfmark.sources.scratch import materialise
from tests.compare import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_table, prose, perturb_text

# Synthetic test data.
EMAIL_ADDRESS = "jo.doe@example.com"
CONFLICTING_COLUMNS = (
    "kept",
    "perplexity",
    "row",
    "digest",
    "findings",
    "size",
    "copies",
    "copy",
    "ids",
    "odd.name",
)


@pytest.fixture(autouse=True)
def key(configure) -> None:
    configure(PSEUDONYM_SECRET_CONF, "key of the tests")


def test_each_stage_transforms_data_and_preserves_columns(
    spark, documents, piece_model
):
    valid_texts = [
        *(prose(seed) for seed in range(58)),
        f"{prose(58, 400)} {EMAIL_ADDRESS}",
        prose(59, 20_000),
    ]
    texts = [
        *valid_texts,
        valid_texts[0],
        perturb_text(valid_texts[1], 0),
        valid_texts[2],
        prose(60).replace(" ", "## "),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        texts,
        doc_id=[*range(57), None, 58, 59, 60, 61, 2, *range(63, len(texts))],
        lang=[None] * len(texts),
        source=[(None, "a", "b")[i % 3] for i in range(len(texts))],
        **dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(texts)),
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialise(stage(spark, results[-1] if results else docs, ""), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, deduplicated, pseudonymised, mixed = map(rows_of, results[:-1])
    assert sorted(row["text"] for row in filtered) == sorted(texts[:63])
    assert sorted(row["text"] for row in deduplicated) == sorted(valid_texts)
    assert [
        row["doc_id"] for row in pseudonymised if row["text"] not in valid_texts
    ] == [58] and len(pseudonymised) == len(valid_texts)
    assert all(
        EMAIL_ADDRESS not in row["text"] and row["n_chars"] == len(row["text"])
        for row in pseudonymised
    )
    assert (
        sum(row["source"] == "a" for row in mixed) == 3 * 20
        and sum(row["source"] == "b" for row in mixed) < 20
    )
    assert all(row[name] == "mine" for row in mixed for name in CONFLICTING_COLUMNS)
    decoded = results[-1].select(decode("ids", piece_model)).collect()
    assert sorted(row[0] for row in decoded) == sorted(row["text"] for row in mixed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and {"doc_id", "ids", "n_tokens"} <= set(
        result.columns
    )
