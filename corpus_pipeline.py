"""Pipeline from raw documents to training tokens: filter, deduplicate, pseudonymise, mix and tokenise.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns. Handling of nulls, ties and duplicate rows follows the underlying operator, and an
empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from shelfmark.llm.inputs import (
    SOURCE_WEIGHTS,
    get_pseudonym_key,
    read_piece_model,
    read_table,
)
from shelfmark.llm.jaccard_join import drop_near_duplicates
from shelfmark.llm.mixing import assign_round_robin_weights, replicate_rows, plan_mix
from shelfmark.llm.pseudonyms import pseudonymise
from shelfmark.llm.quality import assess_quality
from shelfmark.llm.queries import piece_digests
from shelfmark.llm.sentence_pieces import with_pieces
from shelfmark.sources.scratch import discard, materialise, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive, or outside the perplexity range for their language."""
    return (
        assess_quality(_pack_columns(docs, "lang"))
        .filter("kept")
        .transform(_unpack_columns, docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` for the modified texts."""
    pseudonymised_df = pseudonymise(_pack_columns(docs), get_pseudonym_key(spark))
    if "n_chars" in docs.columns:
        n_chars = when(size("findings") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        pseudonymised_df = pseudonymised_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(pseudonymised_df, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Replicated documents keep their ``doc_id``."""
    mix_plan_df = plan_mix(
        _pack_columns(docs, "doc_id", "source"),
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
    )
    return _unpack_columns(replicate_rows(mix_plan_df), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids``, with digests of the ids and of the decoded text."""
    encoded_df = with_pieces(docs, read_piece_model())
    return encoded_df.select(
        "doc_id", "n_tokens", *piece_digests(), "lang", "source", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result as Parquet to the shared scratch folder.

    A stage's intermediate tables and its input are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark) as scope:
            result_df = scope.keep(materialise(stage(spark, docs, sf_dir), name))
        discard(docs)
        docs = result_df
    return docs


def _pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``, nesting the rest in ``row`` so output columns cannot overwrite them."""
    return docs.select(
        "text", *required_cols, struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_columns(rows: DataFrame, like: DataFrame) -> DataFrame:
    return rows.select(
        *(
            col("text") if name == "text" else col("row")[name].alias(name)
            for name in like.columns
        )
    )
