"""Tests for license detection and for resolving overlapping matches by priority and containment."""

import re

import pytest

from shelfmark.llm import queries, queries_sql
from shelfmark.llm.license_rules import RULES, LicenseRule
from shelfmark.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This is under the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": [
        "agpl-3.0"
    ],
    "see the general\npublic -- LICENSE": ["gpl"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "cc-by-nc-sa": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa-3.0"],
    "https://creativecommons.org/licenses/by-nd/2.5/": ["cc-by-nd-2.5"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Released under the MIT License, or GPLv2 at your option.": ["gpl-2.0", "mit"],
    "© 2020 Made-up Press. All rights reserved.": ["reserved"],
    "Tous droits réservés": ["reserved"],
    "The origin of this software must not be misrepresented;": ["zlib"],
    "Sie kommt mit dem Zug; the apache helicopter; acc by; cc bye; ccby; all rights reservedé": [],
}


def test_notices_get_most_specific_label(documents):
    rows = scan_licenses(documents(list(NOTICES))).collect()
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert all((0 < row.score <= 1) if row.licenses else row.score == 0 for row in rows)


def test_prefilter_has_no_false_negatives(documents):
    patterns = [rule.compile() for rule in RULES]
    assert len(patterns) > 500
    for row in scan_licenses(documents([*NOTICES, " ".join(NOTICES)])).collect():
        normalised = b" ".join(
            [b"", *re.findall(rb"[0-9a-z\x80-\xff]+", row.text.encode().lower()), b""]
        )
        expected_rule_ids = [
            rule_id
            for rule_id, pattern in enumerate(patterns)
            for _ in pattern.finditer(normalised)
        ]
        assert (
            sorted(detection.rule for detection in row.detections) == expected_rule_ids
        )


def test_every_pattern_has_whole_word_keyword():
    assert all(
        re.search(r"(^| | \)\??)<[^ ()?]+>($| |\( )", rule.pattern) for rule in RULES
    )
    with pytest.raises(ValueError, match="keyword"):
        LicenseRule("none", "no keyword here", 50)


def test_overlaps_are_resolved_by_priority_containment_and_rule_order(documents):
    rules = [
        LicenseRule("inner", "<b>", 50),
        LicenseRule("outer", "a <b> c", 50),
        LicenseRule("twin", "<a> b c", 50),
        LicenseRule("beside", "<c> d", 50),
        LicenseRule("weak", "<d> e f g", 10),
        LicenseRule("apart", "<h>", 10),
    ]
    result = scan_licenses(documents(["é; A b, c d e f g h"]), rules).first()
    assert result.licenses == ["apart", "beside", "outer"]
    assert [
        (d.label, d.first_word, result.text[d.start : d.end])
        for d in result.detections
        if not d.suppressed
    ] == [
        ("outer", 1, "A b, c"),
        ("beside", 3, "c d"),
        ("apart", 8, "h"),
    ]


def test_handles_edge_case_texts_and_column_name_collisions(documents):
    texts = [*EDGE_CASE_TEXTS, prose(0, 50_000) + " cc by" * 5_000]
    rows = rows_of(
        scan_licenses(
            documents(texts, doc_id=[None] * 10, score=["x"] * 10, fields=[1] * 10)
        )
    )
    assert [row["n_words"] for row in rows] == [0, 0, 0, 1, 2, 2, 6, 4, 1, 60_000]
    assert [(row["licenses"], row["score"], row["fields"]) for row in rows[-2:]] == [
        ([], 0, 1),
        (["cc-by"], 0.75, 1),
    ]
    assert scan_licenses(documents([])).collect() == []


def test_license_scan_query_reports_every_base_phrase(spark, sample_folder):
    rows = rows_of(queries.license_scan(spark, sample_folder))
    expected = run_sql(sample_folder, queries_sql.BASE_PHRASE_POSITIONS_SQL)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert all(
        set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        for row in rows
    )
    assert {"gpl,gpl-3.0", "cc-by,cc-by-nc-4.0", "mit"} <= {
        row["labels"] for row in rows
    }
