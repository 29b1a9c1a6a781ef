"""Tests for Merkle tree fingerprints and edit detection, using a pure Python reference implementation."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col

from shelfmark.llm.merkle import (
    tree_similarity,
    locate_edits,
    locate_sentence_edits,
    merkle_tree,
    with_fingerprints,
)
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, prose


def split_sentences(line: str) -> list[str]:
    return re.sub("([.!?]) |([。！？])", r"\1\2\n", line).split("\n")


def root_of(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256(" ".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        paragraph_hash = digest(
            "paragraph",
            *(
                f"{digest(sentence)[:32]}{len(sentence) + 1}"
                for sentence in split_sentences(line)
            ),
        )
        sections[-1].append(f"{paragraph_hash[:32]}{len(line) + 1}")
        if not line or paragraph_hash.startswith("0"):
            sections.append([])
    return digest(
        "root",
        *(digest("section", *paragraphs) for paragraphs in sections if paragraphs),
    )


def dice_similarity(text: str | None, other_text: str | None) -> float:
    left, right = (
        {sentence + "\n" for sentence in split_sentences(side or "")}
        for side in (text, other_text)
    )
    return 2 * len("".join(left & right)) / len("".join([*left, *right]))


def test_root_hashes_match_reference_without_python_udfs(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "\n\n",
        "a\nb",
        "b\na",
        "a\nb\n",
        prose(0, 3000),
        "\n".join(map(str, range(100_000))),
    ]
    texts += [
        "a. b",
        "a.\nb",
        "a.b",
        "a.  b",
        "a. b. ",
        "甲。乙。",
        "甲。 乙。",
        "! ".join(map(str, range(100_000))),
    ]
    result_df = with_fingerprints(
        documents(texts, doc_id=[None] * len(texts), tree=[0] * len(texts))
    ).select("fingerprint")
    roots = [row.fingerprint for row in result_df.collect()]
    assert roots == list(map(root_of, texts))
    assert len(set(roots)) == len({text or "" for text in texts})
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert with_fingerprints(documents([])).collect() == []


def test_tree_similarity_matches_sentence_dice_coefficient(frame):
    long_text = "\n".join(map(str, range(50_000)))
    pairs = [
        (None, ""),
        ("a", "b"),
        ("a\nb", "b\na\na"),
        (prose(0), prose(0)[:500]),
        (long_text, long_text[1000:]),
    ]
    pairs += [
        ("One. Two? Three! Four.", "One. Two?\nThree! Five."),
        ("甲。乙。丙", "甲。乙。丁"),
    ]
    trees = frame(
        one=[left for left, _ in pairs], two=[right for _, right in pairs]
    ).withColumns({side: merkle_tree(side) for side in ("one", "two")})
    actual = trees.select(tree_similarity(col("one"), col("two"))).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [dice_similarity(*pair) for pair in pairs]
    )


def test_insertion_preserves_other_section_hashes(documents):
    text = prose(0, 6000)
    texts = [text, "new\n" + text, *(f"new {i}\n{text}" for i in range(20))]
    before, *edited = (
        row[0]
        for row in documents(texts).select(merkle_tree("text").sections).collect()
    )
    assert len(before) > 20
    for first, *rest in edited:
        is_new_section = first.paragraphs[0].hash.startswith("0")
        assert [section.hash for section in rest] == [
            section.hash for section in (before if is_new_section else before[1:])
        ]
        assert first.hash != before[0].hash


def test_locates_edits_by_line(documents):
    lines = prose(0, 2400).split("\n")
    edited = [*lines[:10], "inserted", *lines[10:150], "changed", *lines[151:]]
    before = documents(
        ["\n".join(lines), "same", "a\na", "a\na", "gone", "x"],
        doc_id=[1, 2, 3, 3, 4, None],
    )
    after = documents(["\n".join(edited), "same", "a\na\na", None], doc_id=[1, 2, 3, 5])
    assert collect_sorted_tuples(
        locate_edits(with_fingerprints(before), with_fingerprints(after)).drop(
            "section"
        )
    ) == [
        (1, "added", 10, 8),
        (1, "added", 151, 7),
        (1, "removed", 150, len(lines[150])),
        (3, "added", 2, 1),
        (4, "removed", 0, 4),
        (5, "added", 0, 0),
    ]


def test_locates_sentence_edits_within_paragraph(documents):
    before = documents(["Title\nOne. Two. Two. Three.", "Cut. Here.", None])
    after = documents(["Title\nOne. Two. Three. And four.", "Cut.\nHere.", ""])
    edits = locate_sentence_edits(with_fingerprints(before), with_fingerprints(after))
    assert collect_sorted_tuples(edits.drop("section")) == [
        (0, "added", 1, 3, 9),
        (0, "removed", 1, 2, 4),
    ]
