"""Tests for the language models against a reference formula, and quality filtering on known good and bad documents."""

import math
import random
from collections import Counter, defaultdict
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from shelfmark.limits import BROADCAST_BYTES
from shelfmark.llm import byte_grams, queries, queries_sql
from shelfmark.llm.kneser_ney import LanguageModels
from shelfmark.llm.quality import (
    QualityRules,
    apply_bands,
    assess_quality,
    surface_metrics,
)
from tests.compare import assert_same_rows, rows_of, run_sql, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_table, prose, perturb_text

OTHER_SYLLABLES = "zü wö chä pf gy xq"


def extract_ngrams(text: str | None, order: int) -> list[bytes]:
    padded = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for n in range(order, 0, -1):
            count_of_counts, self.discounts[n] = Counter(counts.values()), [
                0.5,
                1.0,
                1.5,
            ]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    estimates if min(estimates) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        discounts = {
            other: self.discounts[len(ngram)][min(count, 3) - 1]
            for other, count in counts.items()
        }
        mass = (
            counts.get(ngram, 0)
            - discounts.get(ngram, 0)
            + sum(discounts.values()) * lower_order_prob
        )
        return mass / sum(counts.values()) if counts else lower_order_prob

    def perplexity(self, text: str | None) -> float:
        ngrams = extract_ngrams(text, self.order)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def test_perplexity_matches_reference_across_broadcast_limits(
    documents, configure, monkeypatch
):
    monkeypatch.setattr(byte_grams, "COUNTS_PER_TASK", 500)
    training_texts = {
        "a": [prose(seed) for seed in range(12)],
        None: [prose(1, 60, OTHER_SYLLABLES), *EDGE_CASE_TEXTS],
        "new": [],
    }
    langs, texts = map(
        list,
        zip(
            *(
                (lang, text)
                for lang, lang_texts in training_texts.items()
                for text in lang_texts
            )
        ),
    )
    models = LanguageModels.fit(documents(texts, lang=langs), order=5)
    reference = {
        lang: ReferenceNgramModel(lang_texts, 5)
        for lang, lang_texts in training_texts.items()
    }
    assert reference["a"].discounts[5] != [0.5, 1.0, 1.5]

    cases = [
        (lang, text)
        for lang in training_texts
        for text in (prose(0), prose(99), "unheard of", *EDGE_CASE_TEXTS)
    ]
    docs = documents([text for _, text in cases], lang=[lang for lang, _ in cases])
    expected = [
        (i, pytest.approx(reference[lang].perplexity(text), rel=1e-5))
        for i, (lang, text) in enumerate(cases)
    ]
    for limit in (BROADCAST_BYTES.default, 30_000, 1):
        configure(BROADCAST_BYTES.key, limit)
        scored_df = models.with_perplexity(
            docs, also=surface_metrics() if limit == 1 else None
        )
        assert (
            collect_sorted_tuples(scored_df.select("doc_id", "perplexity")) == expected
        )
    assert scored_df.where("doc_id = 0").first().n_words == 120


def test_context_probabilities_sum_to_one_after_pruning(documents):
    ngrams = LanguageModels.fit(
        documents([prose(0)]), order=3, min_count=4
    ).ngrams.toPandas()
    assert (ngrams.n == 3).sum() == sum(
        count >= 4 for count in Counter(extract_ngrams(prose(0), 3)).values()
    )
    contexts = ngrams.groupby([ngrams.n, ngrams.gram // 256])
    assert (contexts.share.sum() + contexts.backoff.max()).tolist() == pytest.approx(
        [1] * len(contexts)
    )


def test_applies_lower_and_upper_perplexity_bounds_per_language(frame):
    perplexities = [*[4.0] * 198, 1.9, 9.0, *[9.0] * 198, 4.0, 19.0]
    counts = {
        "n_words": [100] * 400,
        "n_symbols": [0] * 400,
        "n_repeat_words": [0] * 400,
    }
    assessed_df = apply_bands(
        frame(lang=["a"] * 200 + [None] * 200, perplexity=perplexities, **counts)
    )
    rejected_df = assessed_df.where("NOT kept").select("lang", "perplexity")
    assert collect_sorted_tuples(rejected_df) == [
        (None, 4.0),
        (None, 19.0),
        ("a", 1.9),
        ("a", 9.0),
    ]


def test_model_rejects_junk_that_passes_surface_rules(documents):
    # Intentionally low-quality texts: random characters, symbol spam and filler.
    rng = random.Random(0)
    noise = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=6))
        for _ in range(100)
    )
    junk = [
        noise,
        prose(2).replace(" ", "## "),
        " ".join("o" * length for length in range(100, 160)),
    ]
    texts = [*map(prose, range(200)), prose(1, 30_000), *junk]
    docs = documents(texts, kept=["replaced"] * len(texts), level=["kept"] * len(texts))
    rejected_df = (
        assess_quality(docs, QualityRules(order=3))
        .where("NOT kept")
        .select("doc_id", "base_failed", "level")
    )
    assert collect_sorted_tuples(rejected_df) == [
        (201, False, "kept"),
        (202, False, "kept"),
        (203, False, "kept"),
    ]


def test_keeps_clean_documents_despite_heavy_duplication(documents):
    duplicate_counts = {"few": 3, "a fifth": 50, "a third": 100}
    rows = [
        (lang, prose(seed, 60))
        for lang, n_copies in duplicate_counts.items()
        for seed in [*range(200), *[0] * n_copies]
    ]
    docs = documents([text for _, text in rows], lang=[lang for lang, _ in rows])
    assert assess_quality(docs).where("NOT kept").isEmpty()


def test_duplicates_do_not_skew_perplexity_band_of_low_resource_language(documents):
    unique_texts = [prose(seed, 60) for seed in range(100)]
    duplicates_by_lang = {
        "none": [],
        "exact": [unique_texts[0]] * 600,
        None: [perturb_text(unique_texts[0], seed) for seed in range(600)],
    }
    rows = [
        (lang, text)
        for lang, duplicates in duplicates_by_lang.items()
        for text in unique_texts + duplicates
    ]
    rows += [("large", prose(seed, 60)) for seed in range(300)]
    assessed_rows = assess_quality(
        documents([text for _, text in rows], lang=[lang for lang, _ in rows])
    ).collect()
    assert Counter(row.lang for row in assessed_rows if row.kept) == Counter(
        lang for lang, _ in rows
    )
    bands = {row.lang: (row.band_low, row.band_high) for row in assessed_rows}
    assert bands["exact"] == bands["none"] and bands[None] == pytest.approx(
        bands["none"], rel=0.02
    )


def test_rejects_frequent_filler_and_repeated_gibberish_despite_heavy_duplication(
    documents,
):
    # Synthetic low-quality texts: unrelated fillers, and random letters with an exact or near duplicate.
    rng = random.Random(0)
    fillers = [
        " ".join("o" * length for length in rng.sample(range(100, 200), 60))
        for _ in range(20)
    ]
    noise_a, noise_b = (
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(100))
        for _ in range(2)
    )
    junk = {
        "same": fillers[:1] * 20,
        "distinct": fillers,
        "noise": [noise_a, noise_a, noise_b, perturb_text(noise_b, 0)],
    }
    clean_texts = [
        *map(prose, range(200)),
        *[prose(0)] * 200,
        *(perturb_text(prose(1), seed) for seed in range(200)),
    ]
    rows = [
        (lang, text)
        for lang, junk_texts in junk.items()
        for text in clean_texts + junk_texts
    ]
    assessed_df = assess_quality(
        documents([text for _, text in rows], lang=[lang for lang, _ in rows])
    )
    expected = [
        (doc_id, False)
        for doc_id, (lang, text) in enumerate(rows)
        if text in junk[lang]
    ]
    assert (
        collect_sorted_tuples(
            assessed_df.where("NOT kept").select("doc_id", "base_failed")
        )
        == expected
    )


def test_keeps_frequently_quoted_passage_and_rejects_filler(documents):
    passage = prose(
        0,
        60,
        " ".join(consonant + vowel for consonant in "bcfghjpvwz" for vowel in "aeiou"),
    )
    # Synthetic filler text.
    rng = random.Random(0)
    fillers = [
        " ".join("o" * length for length in rng.sample(range(100, 200), 60))
        for _ in range(10)
    ]
    texts = [
        *fillers,
        passage,
        *(f"{prose(seed, 400)} {passage}" for seed in range(100)),
    ]
    assessed_df = assess_quality(documents(texts))
    assert collect_sorted_tuples(assessed_df.where("NOT kept").select("doc_id")) == [
        (doc_id,) for doc_id in range(10)
    ]
    assert collect_sorted_tuples(
        assessed_df.where("kept AND perplexity < band_low").select("text")
    ) == [(passage,)]


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            "a a a a",
            "a b c x a b c <|>",
            "b c",
            "x a b c",
            "é é é\n" * 40,
            prose(0),
        ],
        [],
    ],
)
def test_surface_metrics_match_sql_on_edge_cases(spark, tmp_path, texts):
    pq.write_table(
        make_documents_table(texts, lang=[None] * len(texts)),
        tmp_path / "documents.parquet",
    )
    result_df = queries.quality_assessments(spark, str(tmp_path))
    assert_same_rows(
        result_df.select(result_df.columns[:7]),
        run_sql(tmp_path, queries_sql.SURFACE_METRICS_SQL),
    )


def test_quality_query_matches_labels(spark, sample_folder):
    rows = rows_of(queries.quality_assessments(spark, sample_folder))
    expected = run_sql(sample_folder, queries_sql.SURFACE_METRICS_SQL)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    labels = {
        row["doc_id"]: row["quality"] for row in run_sql(sample_folder, "FROM labels")
    }
    outcomes = {
        (labels.get(row["doc_id"]), row["kept"])
        for row in rows
        if not row["base_failed"]
    }
    assert outcomes == {(0, False), (1, True), (None, False), (None, True)}
