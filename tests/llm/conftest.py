"""Document and model fixtures for the corpus operator tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.inputs import read_piece_model
from shelfmark.llm.piece_model import PieceModel
from tests.llm.corpus import make_documents_table


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts. Keyword arguments override or add columns."""
    return lambda texts, **columns: spark.createDataFrame(
        make_documents_table(texts, **columns)
    ).coalesce(2)


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return read_piece_model()
