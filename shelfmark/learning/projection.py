"""Principal component analysis (PCA) of product vectors, to make them cheaper to store and compare."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfmark.operators.arrays import as_lists, as_matrix
from shelfmark.operators.totals import sum_batch_arrays


@dataclass(frozen=True)
class Projection:
    """PCA model: the ``mean`` of ``n_fitted`` vectors and their principal ``axes``, as rows by descending variance."""

    n_fitted: int
    mean: np.ndarray
    axes: np.ndarray

    @staticmethod
    def fit(vectors_df: DataFrame, dimensions: int, n_axes: int = 16) -> "Projection":
        """Fit on ``features`` in a single pass. Each axis is signed so its largest-magnitude component is positive."""
        moments = sum_batch_arrays(
            vectors_df.select("features"),
            _compute_moments,
            (dimensions + 1, dimensions + 1),
        )
        n_fitted = round(moments[0, 0])
        moments = moments / max(n_fitted, 1)
        mean = moments[0, 1:]
        _, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
        axes = eigenvectors.T[::-1][:n_axes]
        largest_loadings = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
        )
        return Projection(n_fitted, mean, axes * np.sign(largest_loadings))

    @property
    def is_determined(self) -> bool:
        """Whether the model was fitted on enough vectors to span all axes."""
        return self.n_fitted > len(self.axes)

    def apply(self, vectors_df: DataFrame) -> DataFrame:
        """Replace ``features`` with its ``projected`` coordinates and the L2 reconstruction error, ``residual``."""
        mean, axes = self.mean, self.axes

        @arrow_udf("struct<projected: array<double>, residual: double>")
        def project(features: pa.Array) -> pa.Array:
            centred = as_matrix(features) - mean
            projected = centred @ axes.T
            residual = np.linalg.norm(centred - projected @ axes, axis=1)
            return pa.StructArray.from_arrays(
                [as_lists(projected), pa.array(residual)], ["projected", "residual"]
            )

        return (
            vectors_df.withColumn("features", project("features"))
            .select("*", "features.*")
            .drop("features")
        )


def _compute_moments(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the vectors' count, sum and cross-products as one Gram matrix by prepending a 1 to each vector."""
    augmented = np.column_stack([np.ones(len(batch)), as_matrix(batch["features"])])
    return augmented.T @ augmented
