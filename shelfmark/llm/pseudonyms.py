"""Format-preserving pseudonymisation of personally identifiable information (PII) in documents.

Each value is mapped through a keyed permutation of all values in its format. The mapping is one-to-one and consistent
across documents and runs, and needs no lookup table or shuffle. Card numbers map to card numbers with a valid check
digit, and dates map to valid dates. Anyone with the key can recover the original values.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelfmark.llm.columns import unused_name
from shelfmark.llm.feistel import KeyedPermutation
from shelfmark.llm.personal_formats import (
    PREFILTER_PATTERNS,
    PII_FORMATS,
    PRIVATE_KEY_FIELD,
    PRIVATE_KEY_HEADER,
    PRIVATE_KEY_LINE_FORMAT,
    PiiFormat,
)
from shelfmark.llm.texts import (
    apply_in_slices,
    segment_offsets,
    segment_sums,
    struct_array,
)
from shelfmark.operators.arrays import list_lengths

PII_KINDS = tuple(PREFILTER_PATTERNS)

_FINDING_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_RESULT_TYPE = "text string, findings array<struct<kind string, start int, end int>>"


def pseudonymise(
    docs: DataFrame, key: bytes, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Replace the PII in ``text`` and add ``findings``, with each match's ``kind`` and offsets in the new text.

    Matches are validated against check digits, calendars and address ranges. A long number with an invalid check digit
    may be a mistyped card number or an account number, so it is replaced as a ``number``. Ambiguous dates such as
    05/06/1980 are parsed month first. Day-first dates such as 25/06/1980 are mapped consistently, but not always to the
    same day as that date written in another format.

    Texts with no findings, including null and empty ones, are unchanged. When matches overlap, the format listed first
    in :data:`~shelfmark.llm.personal_formats.PII_FORMATS` takes precedence. Rows are processed independently.
    """
    return _permute_values(docs, KeyedPermutation(key, step=1), kinds)


def depseudonymise(
    docs: DataFrame, key: bytes, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Reverse :func:`pseudonymise`. Dates are restored to the original day, though their formatting may differ."""
    return _permute_values(docs, KeyedPermutation(key, step=-1), kinds)


def _permute_values(
    docs: DataFrame, permute: KeyedPermutation, kinds: Sequence[str]
) -> DataFrame:
    if not permute.key:
        raise ValueError("the key must not be empty")
    if unknown := set(kinds) - set(PII_KINDS):
        raise ValueError(f"unknown kinds {sorted(unknown)}; choose from {PII_KINDS}")
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    result_col = unused_name("result")
    docs = docs.withColumn(
        result_col,
        apply_in_slices(
            partial(_rewrite_texts, formats, permute), _RESULT_TYPE, "text"
        ),
    )
    output_cols = {
        "text": coalesce(col(result_col)["text"], "text"),
        "findings": col(result_col)["findings"],
    }
    return docs.withColumns(output_cols).drop(result_col)


def _rewrite_texts(
    formats: list[PiiFormat], permute: KeyedPermutation, texts: pa.Array
) -> pa.StructArray:
    """Rewrite PII in lines that match the prefilter. Texts with no findings are returned as null to save transfer."""
    lines = pc.split_pattern(texts, "\n")
    prefilter = "|".join(dict.fromkeys(PREFILTER_PATTERNS[fmt.kind] for fmt in formats))
    candidate_mask = pc.match_substring_regex(lines.flatten(), prefilter).to_numpy(
        zero_copy_only=False
    )
    line_offsets = segment_offsets(list_lengths(lines))
    rewritten = [None] * len(texts)
    findings = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(segment_sums(candidate_mask, list_lengths(lines))):
        fragments, offset = [], 0
        for line, candidate_formats in _iter_candidate_formats(
            formats, lines[row].as_py(), candidate_mask[line_offsets[row] :]
        ):
            for kind, fragment in _rewrite_line(
                candidate_formats, permute, line + "\n"
            ):
                if kind:
                    findings[row].append((kind, offset, offset + len(fragment)))
                fragments.append(fragment)
                offset += len(fragment)
        rewritten[row] = (
            "".join(fragments).removesuffix("\n") if findings[row] else None
        )
    return struct_array(
        text=pa.array(rewritten, pa.string()),
        findings=pa.array(findings, pa.list_(_FINDING_ARROW_TYPE)),
    )


def _iter_candidate_formats(
    formats: list[PiiFormat], lines: list[str], candidate_mask: Iterable[bool]
) -> Iterator[tuple[str, list[PiiFormat]]]:
    """Yield each line with the formats to search it for.

    The prefilter cannot detect the body of a private key, so those lines are identified by the preceding header.
    """
    detect_keys = any(fmt.kind == PRIVATE_KEY_LINE_FORMAT.kind for fmt in formats)
    in_key_block = False
    for line, is_candidate in zip(lines, candidate_mask):
        if in_key_block and PRIVATE_KEY_LINE_FORMAT.pattern.match(line):
            yield line, [PRIVATE_KEY_LINE_FORMAT]
        else:
            yield line, formats if is_candidate else []
            in_key_block = (in_key_block and PRIVATE_KEY_FIELD.match(line)) or (
                detect_keys and is_candidate and PRIVATE_KEY_HEADER.search(line)
            )


def _rewrite_line(
    formats: list[PiiFormat], permute: KeyedPermutation, line: str
) -> list[tuple[str | None, str]]:
    """Return the rewritten line as ``(kind, text)`` fragments, where ``kind`` is None for unmatched text."""
    replaced_mask = bytearray(len(line))
    replacements = []
    for kind, pattern, rewrite in formats:
        offset = 0
        while match := pattern.search(line, offset):
            start, end = match.span("value")
            pseudonym = (
                None if any(replaced_mask[start:end]) else rewrite(match, permute)
            )
            if pseudonym:
                replaced_mask[start:end] = b"\1" * (end - start)
                replacements.append((start, end, kind, pseudonym))
            offset = end if pseudonym else start + 1
    fragments, offset = [], 0
    for start, end, kind, pseudonym in sorted(replacements):
        fragments += [(None, line[offset:start]), (kind, pseudonym)]
        offset = end
    return [*fragments, (None, line[offset:])]
