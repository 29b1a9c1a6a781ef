"""Perplexity-based quality filtering, using language models trained on the corpus itself.

Simple surface metrics select the documents that look like prose. These are used to train one model per language, and
their perplexities define that language's band of accepted values. Gibberish, menus and symbol spam are hard to predict
and score above the band, while filler is too predictable and scores below it. Exact and near duplicates count only
once; otherwise the model would memorise them and the band would narrow around their perplexity.
"""

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, percentile

from shelfmark.llm.columns import with_lookup_struct, unused_name
from shelfmark.llm.copies import dedup_key, find_duplicates, remove_duplicates
from shelfmark.llm.kneser_ney import LanguageModels
from shelfmark.llm.texts import (
    TextMetrics,
    segment_ids,
    segment_sums,
    struct_array,
    shingle_hashes,
    word_hashes,
)
from shelfmark.sources.scratch import materialise

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_NGRAM_SIZE = 3
METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Quantiles are exact for log-perplexities rounded to this many decimals.
BAND_DECIMALS = 2


@dataclass(frozen=True)
class QualityRules:
    """Surface metric thresholds, language model hyperparameters and perplexity band settings.

    A band ranges from the ``low_quantile`` perplexity of a language's prose divided by ``below`` to the
    ``high_quantile`` multiplied by ``above``. This rejects outliers rather than a fixed fraction, so a clean corpus is
    kept in full. Both quantiles default to quartiles, which low-quality text cannot determine unless it makes up a
    quarter of the deduplicated prose. N-grams seen fewer than ``min_count`` times are scored by backoff; otherwise
    gibberish would score well just by being in the training data.

    The model also memorises passages quoted by many different documents, so low perplexity alone does not imply low
    quality. Filler differs in that it also compresses well. A text is therefore exempt from the lower bound if its
    compressed size is at least ``varied_packed_share`` of its original size, as is the case for ordinary prose.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    prose_symbols_per_word: float = 0.1
    order: int = 5
    min_count: int = 2
    low_quantile: float = 0.25
    high_quantile: float = 0.75
    below: float = 2.0
    above: float = 2.0
    varied_packed_share: float = 0.35

    def fails(self, get_metric: Callable = col) -> Column:
        """Check whether a text is too short or too repetitive, regardless of its perplexity.

        ``get_metric`` maps a metric name to a column or an array.
        """
        is_repetitive = 100 * get_metric(
            "n_repeat_words"
        ) > self.max_repeat_percent * get_metric("n_words")
        return (get_metric("n_words") < self.min_words) | is_repetitive

    def is_prose(self, get_metric: Callable = col) -> Column:
        return ~self.fails(get_metric) & (
            get_metric("n_symbols")
            <= self.prose_symbols_per_word * get_metric("n_words")
        )


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, keep_text: bool = True
) -> DataFrame:
    """Add :func:`surface_metrics`, ``packed_share``, ``perplexity`` and the columns from :func:`apply_bands`.

    The scored rows are materialised to scratch storage once; with ``keep_text=False`` that table is small. Null texts
    are treated as empty and fail the minimum length. Documents with a null ``lang`` share one model. Exact and near
    duplicates within a language count once towards its model and band, but every row is assessed on its own text.
    """

    def is_prose(texts: pa.Array) -> np.ndarray:
        metrics = _compute_surface_metrics(texts)
        return rules.is_prose(lambda name: metrics.field(name).to_numpy())

    key_col = unused_name("key")
    duplicates = find_duplicates(docs, is_prose)
    deduped_df = remove_duplicates(
        docs.select("lang", "text", dedup_key().alias(key_col)), key_col, duplicates
    )
    models = LanguageModels.fit(
        deduped_df, rules.order, rules.min_count, select=is_prose
    )
    extra_metrics = TextMetrics(
        _compute_metrics_with_compression,
        f"{surface_metrics().fields}, packed_share double",
    )
    scored_df = models.with_perplexity(docs, also=extra_metrics).withColumn(
        key_col, dedup_key()
    )
    scored_df = materialise(
        scored_df if keep_text else scored_df.drop("text"), "scored"
    )
    deduped_scores_df = remove_duplicates(
        scored_df.select("lang", "perplexity", *METRIC_NAMES, key_col),
        key_col,
        duplicates,
    )
    is_varied = col("packed_share") >= rules.varied_packed_share
    return apply_bands(
        scored_df, rules, counted=deduped_scores_df, is_varied=is_varied
    ).drop(key_col)


def surface_metrics() -> TextMetrics:
    """Return the surface metrics. Words are split on ASCII whitespace, and all metrics are 0 for a null text.

    - ``n_words``: the number of words;
    - ``word_chars``: the number of code points in those words;
    - ``n_symbols``: the number of characters that are in :data:`SYMBOLS`;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text.
    """
    return TextMetrics(
        _compute_surface_metrics, ", ".join(f"{name} long" for name in METRIC_NAMES)
    )


def apply_bands(
    scored_df: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    counted: DataFrame | None = None,
    is_varied: Column | bool = False,
) -> DataFrame:
    """Add the per-language ``band_low`` and ``band_high``, ``base_failed`` (failed the surface rules) and ``kept``.

    Bands are computed from the prose rows in ``counted``, which defaults to ``scored_df``. Both bounds are inclusive,
    and rows where ``is_varied`` is true are exempt from the lower bound. A language with no prose has no band, so all
    of its documents are rejected.
    """
    log_perplexity = F.round(log("perplexity"), BAND_DECIMALS).alias("level")
    histogram_df = (
        (scored_df if counted is None else counted)
        .filter(rules.is_prose())
        .groupBy("lang", log_perplexity)
        .count()
    )
    quantiles = (rules.low_quantile, rules.high_quantile)
    q_low, q_high = (
        exp(percentile("level", quantile, col("count"))) for quantile in quantiles
    )
    bands_df = histogram_df.groupBy("lang").agg(
        (q_low / rules.below).alias("low"), (q_high * rules.above).alias("high")
    )
    band_col = unused_name("band")
    band_low = col(band_col)["low"]
    band_high = col(band_col)["high"]
    passes_band = ((col("perplexity") >= band_low) | is_varied) & (
        col("perplexity") <= band_high
    )
    is_accepted = ~rules.fails() & coalesce(passes_band, lit(False))
    joined_df = with_lookup_struct(
        scored_df, col("lang"), materialise(bands_df, "bands"), col("lang"), band_col
    )
    output_cols = {
        "band_low": band_low,
        "band_high": band_high,
        "base_failed": rules.fails(),
        "kept": is_accepted,
    }
    return joined_df.withColumns(output_cols).drop(band_col)


def _compute_surface_metrics(texts: pa.Array) -> pa.StructArray:
    texts = texts.fill_null("")
    n_spaces, n_symbols, n_dup_lines = np.array(
        [*map(_count_bytes, texts.cast(pa.large_binary()).to_pylist())]
    ).T
    hashed_words, n_words = word_hashes(texts)
    ngram_hashes, starts = shingle_hashes(hashed_words, n_words, REPEAT_NGRAM_SIZE)
    ngram_hashes += segment_ids(n_words)[starts].view(np.uint64)
    sort_order = ngram_hashes.argsort()
    dup_indices = np.flatnonzero(np.diff(ngram_hashes[sort_order]) == 0)
    is_repeated = np.zeros(len(hashed_words), bool)
    is_repeated[
        starts[sort_order[np.concatenate([dup_indices, dup_indices + 1])], None]
        + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return struct_array(
        n_words=n_words,
        word_chars=pc.utf8_length(texts).to_numpy() - n_spaces,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=segment_sums(is_repeated, n_words),
    )


def _compute_metrics_with_compression(texts: pa.Array) -> pa.StructArray:
    """Compute the surface metrics plus ``packed_share``: compressed size over original size, or 1 for an empty text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    compression_ratios = [
        len(zlib.compress(text, wbits=-zlib.MAX_WBITS)) / len(text) if text else 1.0
        for text in encoded
    ]
    metrics = pa.RecordBatch.from_struct_array(_compute_surface_metrics(texts))
    return metrics.append_column(
        "packed_share", pa.array(compression_ratios, pa.float64())
    ).to_struct_array()


def _count_bytes(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_spaces, n_symbols = (
        len(text) - len(text.translate(None, chars)) for chars in (WHITE_SPACE, SYMBOLS)
    )
    return n_spaces, n_symbols, len(lines) - len(set(lines))
