"""Exact token statistics for a corpus, computed from a histogram of document lengths.

The corpus is tokenised once. Suffix sums over the histogram then give the totals, any quantile and the truncation
statistics for any context limit, without rescanning the documents.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfmark.llm.columns import with_lookup_struct, unused_name
from shelfmark.llm.prefix_sums import with_suffix_sums
from shelfmark.sources.scratch import materialise


def length_histogram(
    docs: DataFrame, length: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct ``length``, for the whole corpus or for each group of the ``by`` columns.

    ``length`` is a document's token count, such as :func:`shelfmark.llm.sentence_pieces.token_count`. Each row has:

    - ``n_docs``: the number of documents of exactly this length;
    - ``docs_above``, ``tokens_above``: the number of longer documents and their total token count;
    - ``total_docs``, ``total_tokens``: the document and token counts of the whole group;
    - ``quantile``: the fraction of documents of at most this length;
    - ``truncated_tokens``: the number of tokens remaining if every document is truncated to this length.

    Null lengths count as 0, nulls in ``by`` form their own group, and input rows are not deduplicated.
    """
    counts = docs.select(*by, zeroifnull(length).cast("long").alias("length")).groupBy(
        *by, "length"
    )
    counts = materialise(counts.agg(count("*").alias("n_docs")), "lengths")
    n_docs = col("n_docs")
    n_tokens = col("n_docs") * col("length")
    suffix_sums_df = with_suffix_sums(
        counts, {"docs_above": n_docs, "tokens_above": n_tokens}, by, "length", levels=1
    )
    group_key = struct(lit(0), *by)
    totals_col = unused_name("totals")
    histogram_df = with_lookup_struct(
        suffix_sums_df, group_key, totals(suffix_sums_df, by), group_key, totals_col
    )
    histogram_df = histogram_df.select(
        *suffix_sums_df.columns,
        f"{totals_col}.total_docs",
        f"{totals_col}.total_tokens",
    )
    return histogram_df.withColumns(
        {
            "quantile": (col("total_docs") - col("docs_above")) / col("total_docs"),
            "truncated_tokens": col("total_tokens")
            - col("tokens_above")
            + col("docs_above") * col("length"),
        }
    )


def totals(histogram_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``total_docs`` and ``total_tokens``: the inclusive suffix sums at its minimum length."""
    n_docs, n_tokens = _tail_totals()
    totals_df = histogram_df.groupBy(*by).agg(
        F.max(n_docs).alias("total_docs"), F.max(n_tokens).alias("total_tokens")
    )
    return totals_df.filter(col("total_docs") > 0)


def length_quantiles(
    histogram_df: DataFrame, fractions: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """For each ``fraction``, return the smallest ``length`` that at least this fraction of documents do not exceed."""
    decimal_fractions = array(*(lit(Decimal(str(fraction))) for fraction in fractions))
    exploded_df = histogram_df.withColumn("fraction", explode(decimal_fractions))
    candidates_df = exploded_df.filter(
        col("total_docs") - col("docs_above") >= col("fraction") * col("total_docs")
    )
    return candidates_df.groupBy(
        *by, col("fraction").cast("double").alias("fraction")
    ).agg(F.min("length").alias("length"))


def truncation_stats(
    histogram_df: DataFrame, limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return truncation statistics for each context ``limit``.

    ``docs_cut`` counts the truncated documents, ``tokens_lost`` the dropped tokens and ``truncated_tokens`` the tokens
    that remain.
    """
    limit = col("limit")
    n_long_docs, long_doc_tokens = (
        zeroifnull(F.max(when(col("length") > limit, total)))
        for total in _tail_totals()
    )
    tokens_lost = long_doc_tokens - n_long_docs * limit
    exploded_df = histogram_df.withColumn(
        "limit", explode(lit(list(limits)).cast("array<long>"))
    )
    return exploded_df.groupBy(*by, "limit").agg(
        n_long_docs.alias("docs_cut"),
        tokens_lost.alias("tokens_lost"),
        (F.max("total_tokens") - tokens_lost).alias("truncated_tokens"),
    )


def _tail_totals() -> tuple[Column, Column]:
    """Return the document and token counts over all documents at least as long as the row's ``length``."""
    return col("docs_above") + col("n_docs"), col("tokens_above") + col("n_docs") * col(
        "length"
    )
