"""Input tables and options for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.concurrency import run_in_parallel
from shelfmark.operators.split import Split
from shelfmark.operators.vectorise import ModelVectoriser, vectoriser_for
from shelfmark.settings import THRESHOLD, RunSettings
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.products import Products
from shelfmark.sources.scratch import scratch_folder
from shelfmark.sources.stores import FolderStore
from shelfmark.sources.text_model import Dictionary, TextModel
from shelfmark.taxonomy import Taxonomy

# Refresh dates default to fixed values so that query results are reproducible.
REFRESH_DATE = "2025-01-15"
EARLIER_REFRESH_DATE = "2024-07-01"

# Maps each command-line query option to its Spark session config key.
OPTIONS = {
    "model": "spark.shelfmark.query.model",
    "network": "spark.shelfmark.query.network",
    "threshold": "spark.shelfmark.query.threshold",
    "refresh_date": "spark.shelfmark.query.refreshDate",
    "model_output": "spark.shelfmark.query.modelOutput",
}


def option(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(OPTIONS[name], None)


def threshold(spark: SparkSession, default: float | None = THRESHOLD) -> float | None:
    return float(value) if (value := option(spark, "threshold")) else default


def refresh_date(spark: SparkSession) -> str:
    return option(spark, "refresh_date") or REFRESH_DATE


def with_options(spark: SparkSession, settings: RunSettings) -> RunSettings:
    return settings.but(
        threshold=threshold(spark, settings.threshold), refresh_date=refresh_date(spark)
    )


def model_outputs(spark: SparkSession) -> Outputs:
    """Return the output location for fitted models: the configured root, or the shared scratch folder if unset."""
    return Outputs.under(
        spark, option(spark, "model_output") or scratch_folder(spark, "models")
    )


def read_products(
    spark: SparkSession, folder: str, taxonomy: Taxonomy, desc_type: str = "partial"
) -> Products:
    return Products(FolderStore(spark, folder), taxonomy, desc_type)


def read_dictionary(spark: SparkSession, folder: str) -> Dictionary:
    return Dictionary.read(FolderStore(spark, option(spark, "model") or folder))


def read_model(
    spark: SparkSession, folder: str, embed_type: str = "word", norm_p: int = 2
) -> TextModel:
    return TextModel.read(
        FolderStore(spark, option(spark, "model") or folder), embed_type, norm_p
    )


def read_vectoriser(
    spark: SparkSession, folder: str, embed_type: str = "word", norm_p: int = 2
) -> ModelVectoriser:
    return vectoriser_for(read_model(spark, folder, embed_type, norm_p))


def assignment_inputs(
    spark: SparkSession, folder: str, taxonomy: Taxonomy
) -> tuple[DataFrame, DataFrame, ModelVectoriser]:
    """Load the unlabelled rows, the labelled rows with a non-null leaf, and the static word embedding vectoriser."""
    products = read_products(spark, folder, taxonomy)
    tasks = [
        lambda: products.unlabelled,
        lambda: products.filed,
        lambda: read_vectoriser(spark, folder),
    ]
    return tuple(run_in_parallel(spark, tasks))


def holdout_inputs(
    spark: SparkSession, folder: str, taxonomy: Taxonomy, embed_type: str = "word"
) -> tuple[Split, ModelVectoriser]:
    """Return the default train/test split of the labelled rows and a vectoriser."""
    products = read_products(spark, folder, taxonomy)
    tasks = [
        lambda: Split(products.labelled).settled(),
        lambda: read_vectoriser(spark, folder, embed_type),
    ]
    return tuple(run_in_parallel(spark, tasks))
