"""Column expressions for tokenising, normalising and matching text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    rlike,
    split,
    substring,
)

TOKEN_PATTERN = r"\p{L}+"


def tokens(text: Column | str) -> Column:
    """Lowercase the text and tokenise it into maximal runs of Unicode letters. Return null for null input.

    Digits, punctuation and combining marks all act as delimiters, so pack sizes don't distinguish products:
    ``"Don't 2x90ML"`` gives ``don, t, x, ml``.
    """
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def wording(text: Column | str) -> Column:
    """Normalise the text to its space-separated tokens, discarding case, digits and punctuation."""
    return array_join(tokens(text), " ")


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains at least one token; false for null input."""
    return coalesce(rlike(text, lit(TOKEN_PATTERN)), lit(False))


def is_subsequence(pattern_col: str, text_col: str) -> Column:
    """Return whether ``text_col`` contains all characters of ``pattern_col`` in order, not necessarily adjacent."""

    def advance_match(n_matched: Column, char: Column) -> Column:
        return n_matched + (char == substring(pattern_col, n_matched + 1, 1)).cast(
            "int"
        )

    return aggregate(split(text_col, ""), lit(0), advance_match) >= length(pattern_col)
