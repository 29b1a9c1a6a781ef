"""Loaders for the tables, model files and keys used by the built-in corpus queries."""

import os
import warnings
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.piece_model import PieceModel

TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_SECRET_CONF = "spark.shelfmark.pseudonymSecret"
DEMO_PSEUDONYM_KEY = "a public key for trial runs"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the tokenizer model from ``model_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.read(
        Path(model_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_MODEL_FILE
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return key.encode()
