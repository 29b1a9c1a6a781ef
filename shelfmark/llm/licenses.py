"""Rule-based detection of licenses and rights statements in documents.

A rule only runs on texts that contain one of its keywords, so most texts skip every rule. When detections overlap,
such as "General Public License" and "GNU Lesser General Public License, version 2.1", the higher-priority one
suppresses the other. At equal priority, a detection suppresses any that it fully contains.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, sort_array, zeroifnull

from shelfmark.llm.columns import with_struct_fields
from shelfmark.llm.license_rules import RULES, LicenseRule
from shelfmark.llm.texts import apply_in_slices, segment_offsets, struct_array

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_NORMALISATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_DETECTION_INT_FIELDS = ("rule", "priority", "first_word", "n_words", "start", "end")
_DETECTION_ARROW_TYPE = pa.struct(
    [
        ("label", pa.string()),
        *((name, pa.int32()) for name in _DETECTION_INT_FIELDS),
        ("suppressed", pa.bool_()),
    ]
)
_DETECTION_TYPE = f"struct<label string, {' '.join(f'{name} int,' for name in _DETECTION_INT_FIELDS)} suppressed boolean>"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add ``n_words``, ``detections``, the unsuppressed ``licenses`` and a ``score`` from 0 to 1 for each text.

    Each detection has the ``rule`` index, ``label`` and ``priority``, a word span (zero-based ``first_word`` and
    ``n_words``), character offsets (``start`` inclusive, ``end`` exclusive) and a ``suppressed`` flag. The score is the
    highest priority divided by 100.

    Null and empty texts have no words, no detections and a score of 0. Ties between detections go to the earlier
    rule. Rows are processed independently, without a shuffle.
    """
    scan_result = apply_in_slices(
        _LicenseScanner(rules).scan,
        f"n_words long, detections array<{_DETECTION_TYPE}>",
        "text",
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    score = zeroifnull(array_max("detections.priority")) / 100
    return with_struct_fields(docs, scan_result).withColumns(
        {"licenses": distinct_labels(unsuppressed), "score": score}
    )


def distinct_labels(detections: Column) -> Column:
    return sort_array(array_distinct(detections["label"]))


class _LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self.rules = rules
        self.compiled: dict[int, re.Pattern[bytes]] = {}
        self.gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.gated[keyword].append(rule_id)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        keywords = frozenset(self.gated)
        n_words = []
        detections = []
        for text_bytes in texts.fill_null("").cast(pa.large_binary()).to_pylist():
            words = text_bytes.translate(_NORMALISATION_TABLE).split()
            candidate_rule_ids = {
                rule_id
                for keyword in keywords.intersection(words)
                for rule_id in self.gated[keyword]
            }
            n_words.append(len(words))
            matches = (
                self._matches(words, candidate_rule_ids) if candidate_rule_ids else []
            )
            detections.append(
                self._resolve(matches, text_bytes.decode(errors="replace"))
                if matches
                else []
            )
        return struct_array(
            n_words=np.array(n_words),
            detections=pa.array(detections, pa.list_(_DETECTION_ARROW_TYPE)),
        )

    def _matches(
        self, words: list[bytes], candidate_rule_ids: set[int]
    ) -> list[tuple[int, int, int]]:
        """Return (start word index, exclusive end word index, rule index) for each match."""
        normalised_text = b" ".join([b"", *words, b""])
        space_offsets = segment_offsets(np.fromiter(map(len, words), np.int64) + 1)
        self.compiled.update(
            (rule_id, self.rules[rule_id].compile())
            for rule_id in candidate_rule_ids - self.compiled.keys()
        )
        return [
            (*space_offsets.searchsorted(match.span()).tolist(), rule_id)
            for rule_id in candidate_rule_ids
            for match in self.compiled[rule_id].finditer(normalised_text)
        ]

    def _resolve(self, matches: list[tuple[int, int, int]], text: str) -> list[tuple]:
        """Return detections in text order, resolving overlaps by highest priority and then longest match."""
        word_spans = [word.span() for word in WORD_PATTERN.finditer(text)]
        word_priorities, covered_until = np.zeros((2, len(word_spans)), np.int64)
        detections = {}
        for start, end, rule_id in sorted(
            matches, key=lambda m: (-self.rules[m[2]].priority, m[0] - m[1], m[2])
        ):
            rule = self.rules[rule_id]
            word_slice = slice(start, end)
            suppressed = bool(
                word_priorities[word_slice].max() > rule.priority
                or covered_until[start] >= end
            )
            if not suppressed:
                word_priorities[word_slice], covered_until[word_slice] = (
                    rule.priority,
                    np.maximum(covered_until[word_slice], end),
                )
            location = start, end - start, word_spans[start][0], word_spans[end - 1][1]
            detections[start, rule_id] = (
                rule.label,
                rule_id,
                rule.priority,
                *location,
                suppressed,
            )
        return [detections[key] for key in sorted(detections)]
