"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfmark.limits import BUCKET_ROWS, TILE_ROWS
from shelfmark.operators.vectorise import ModelVectoriser
from shelfmark.queries.inputs import read_vectoriser
from tests import odd_catalogue


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from one list of values per column."""
    return lambda **columns: spark.createDataFrame(pa.table(columns))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tiles(configure: Callable[[str, object], None]) -> None:
    """Lower the size limits so that a few hundred rows produce multiple buckets and tiles that span Arrow batches."""
    configure(BUCKET_ROWS.key, 64)
    configure(TILE_ROWS.key, 32)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a sample dataset with a few thousand realistic rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder() -> str:
    """Return the path to a dataset large enough to evaluate a trained model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_catalogue.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrise a test over the edge-case catalogue and the sample dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset with a text model and empty product tables."""
    return odd_catalogue.write(tmp_path_factory.mktemp("empty"), rows_per_table=0)


@pytest.fixture(scope="session")
def vectoriser(spark: SparkSession, odd_folder: str) -> ModelVectoriser:
    """Return a vectoriser that averages word vectors from the edge-case catalogue's small vocabulary."""
    return read_vectoriser(spark, odd_folder)
