"""Tests that statistics derived from the histogram match those computed directly from the documents."""

import os
import random
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql.functions import col

from shelfmark.llm import queries
from shelfmark.llm.inputs import TOKENIZER_MODEL_FILE
from shelfmark.llm.sentence_pieces import token_count
from shelfmark.llm.token_counts import (
    length_histogram,
    length_quantiles,
    totals,
    truncation_stats,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import load_sample_documents


def build_expected_histogram(lengths: list[int]) -> list[tuple]:
    values, rows = np.array(lengths), []
    for n in np.unique(values):
        longer = values[values > n]
        truncated = values.clip(0, n)
        rows.append(
            (
                n,
                (values == n).sum(),
                len(longer),
                longer.sum(),
                len(values),
                values.sum(),
                (values <= n).mean(),
                truncated.sum(),
            )
        )
    return rows


def test_histogram_query_counts_all_tokens(spark, sample_folder):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_MODEL_FILE)
    )
    lengths = [
        len(tokenizer.encode(row["text"]))
        for row in load_sample_documents(sample_folder)
    ]
    assert collect_sorted_tuples(
        queries.token_histogram(spark, sample_folder)
    ) == build_expected_histogram(lengths)


def test_totals_quantiles_and_truncation_stats_per_group(frame):
    rng = random.Random(0)
    groups = {
        None: [0, 0, 5, 5, 5, 256, 257, 900, 2**33, 7],
        "web": [rng.randrange(3000) for _ in range(1000)],
    }
    sources, lengths = zip(
        *(
            (source, n or None)
            for source, group_lengths in groups.items()
            for n in group_lengths
        )
    )
    histogram = length_histogram(
        frame(source=list(sources), n_docs=list(lengths)), col("n_docs"), by=["source"]
    )
    percentiles = [0, 7, 30, 50, 99, 100]
    limits = [0, 5, 6, 256, 2048, 2**34]
    assert collect_sorted_tuples(totals(histogram, ["source"])) == [
        (source, len(group_lengths), sum(group_lengths))
        for source, group_lengths in groups.items()
    ]
    assert collect_sorted_tuples(
        length_quantiles(histogram, [pct / 100 for pct in percentiles], ["source"])
    ) == [
        (
            source,
            pct / 100,
            min(
                n
                for rank, n in enumerate(sorted(group_lengths), 1)
                if 100 * rank >= pct * len(group_lengths)
            ),
        )
        for source, group_lengths in groups.items()
        for pct in percentiles
    ]
    assert collect_sorted_tuples(truncation_stats(histogram, limits, ["source"])) == [
        (
            source,
            limit,
            sum(n > limit for n in group_lengths),
            sum(group_lengths) - retained_tokens,
            retained_tokens,
        )
        for source, group_lengths in groups.items()
        for limit in limits
        for retained_tokens in [sum(min(n, limit) for n in group_lengths)]
    ]


def test_histogram_handles_edge_case_texts_and_empty_input(documents, piece_model):
    length = token_count("text", piece_model)
    docs = documents(
        [None, "", "the", "the", "the " * 99_999 + "the"], length=["clashing"] * 5
    )
    assert collect_sorted_tuples(
        length_histogram(docs, length)
    ) == build_expected_histogram([0, 0, 1, 1, 100_000])
    assert length_histogram(documents([]), length).collect() == []
