"""Predefined corpus queries. Each applies one operator, with default settings, to a full table in ``sf_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from shelfmark.llm.inputs import (
    SOURCE_WEIGHTS,
    get_pseudonym_key,
    read_piece_model,
    read_table,
)
from shelfmark.llm.jaccard_join import jaccard_join
from shelfmark.llm.language_id import LanguageIdentifier
from shelfmark.llm.license_rules import PHRASE
from shelfmark.llm.licenses import distinct_labels, scan_licenses
from shelfmark.llm.mixing import assign_round_robin_weights, plan_mix
from shelfmark.llm.pseudonyms import pseudonymise
from shelfmark.llm.quality import METRIC_NAMES, assess_quality
from shelfmark.llm.sentence_pieces import token_count, with_pieces
from shelfmark.llm.token_counts import length_histogram
from shelfmark.llm.warc_captures import assemble_captures
from shelfmark.llm.warc_reader import first_header_value, read_records
from shelfmark.llm.warc_writer import write_archives
from shelfmark.sources.scratch import scratch_folder


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, with round-robin source weights 5, 2 and 1."""
    docs = read_table(spark, sf_dir)
    plan_df = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's match positions for the three base phrases and the licenses found by the full rule set."""
    phrases = F.filter("detections", lambda detection: detection["priority"] == PHRASE)
    return scan_licenses(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["first_word"]).cast("long").alias("first_word"),
        array_max(phrases["first_word"]).cast("long").alias("last_word"),
        array_join(distinct_labels(phrases), ",").alias("base_labels"),
        array_join(
            sort_array(array_union(distinct_labels(phrases), "licenses")), ","
        ).alias("labels"),
        "score",
        array_join("licenses", ",").alias("prevailing_labels"),
    )


def near_duplicate_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join(read_table(spark, sf_dir)).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the web pages as deduplicated WARC files, read them back and return one row per capture."""
    pages_df = read_table(spark, sf_dir, "pages")
    archive_dir = scratch_folder(spark, "archives")

    def extract_page_id(metadata_col: str) -> Column:
        return first_header_value(
            "page-id", array_join(f"{metadata_col}.fields", "")
        ).cast(pages_df.schema["page_id"].dataType)

    write_archives(pages_df, archive_dir)
    return assemble_captures(
        read_records(spark, archive_dir), keep_payloads=False
    ).select(
        extract_page_id("metadata").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


def quality_assessments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's surface metrics and whether its perplexity is within the band for its language.

    A text below the band is still kept if it is a passage that the model has memorised rather than filler.
    """
    assessed_df = assess_quality(
        read_table(spark, sf_dir).select("doc_id", "lang", "text"), keep_text=False
    )
    return assessed_df.select(
        "doc_id",
        *METRIC_NAMES,
        "base_failed",
        "kept",
        "perplexity",
        "band_low",
        "band_high",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, sf_dir).withColumn("held_out", is_held_out)
    model = LanguageIdentifier.fit(docs.filter(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    return with_pieces(read_table(spark, sf_dir), read_piece_model()).select(
        "doc_id", "n_tokens", *piece_digests()
    )


def piece_digests() -> list[Column]:
    """Return SHA-256 digests of ``ids`` and ``decoded``, for comparing two tokenisations of a corpus."""
    return [
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, for each sequence length, its document count, its quantile and the tokens left by truncating to it."""
    return length_histogram(
        read_table(spark, sf_dir), token_count("text", read_piece_model())
    )


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the number and kinds of PII findings."""
    return pseudonymise(read_table(spark, sf_dir), get_pseudonym_key(spark)).select(
        "doc_id",
        "text",
        size("findings").cast("long").alias("n_findings"),
        array_join(sort_array(array_distinct("findings.kind")), ",").alias("kinds"),
    )
