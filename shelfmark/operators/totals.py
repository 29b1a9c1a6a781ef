"""Sum a fixed-size array, such as a gradient or a Gram matrix, over all rows of a table."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_batch_arrays(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch of ``df`` and return the element-wise sum.

    Each task computes a partial sum and a shuffle aggregates them, so only one array of ``shape`` is collected to
    the driver, regardless of the number of tasks.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield pa.record_batch({"position": np.arange(len(values)), "value": values})

    partial_sums = df.mapInArrow(sum_partition, "position long, value double")
    total = (
        partial_sums.groupBy("position")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("position")
    )
    return total["value"].to_numpy().reshape(shape) if len(total) else np.zeros(shape)
