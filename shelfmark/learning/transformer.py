"""MLlib transformer that wraps a saved text model to produce description vectors for downstream estimators."""

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shelfmark.operators.vectorise import vectoriser_for
from shelfmark.sources.text_model import TextModel


class DescriptionVectoriser(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds an MLlib vector column for the text in ``inputCol``. Rows with no in-vocabulary words are dropped."""

    modelPath = Param(
        Params._dummy(),
        "modelPath",
        "folder of a saved text model",
        TypeConverters.toString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        modelPath: str | None = None,
        inputCol: str | None = None,
        outputCol: str = "features"
    ):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectoriser = vectoriser_for(
            TextModel.load(dataset.sparkSession, self.getOrDefault(self.modelPath))
        )
        # Pack the input columns into a struct to avoid name collisions with the vectoriser's columns.
        packed_df = dataset.select(
            struct("*").alias("row"), col(self.getInputCol()).alias("text")
        )
        return vectoriser.vectorise(packed_df).select(
            "row.*", array_to_vector("features").alias(self.getOutputCol())
        )
