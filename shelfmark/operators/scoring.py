"""Score queries against catalogue rows in the same block, without shuffling pairs.

Spark shuffles both sides once, by tile (see :mod:`shelfmark.operators.tiling`). A task multiplies each tile's query
and catalogue vectors as matrices, one *slab* of a few hundred queries at a time, and a *reduction* selects the scores
to emit as rows, such as each query's top score.

This is effectively a cogroup. It uses ``mapInArrow`` because most blocks have only a few dozen rows, and the overhead
of one Python call per block would exceed the cost of scoring them.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from shelfmark.concurrency import run_in_parallel
from shelfmark.functions.scores import SCORE_SCALE, SCORE_COLUMN
from shelfmark.operators.arrays import BatchColumns, run_starts
from shelfmark.operators.matrices import DenseVectors, SparseVectors
from shelfmark.operators.tiling import IS_QUERY, TILE, Tiling, partition_into_tiles
from shelfmark.operators.vector_sources import VectorLoader, VectorSource

MATCHED_SUFFIX = "_matched"

# Slabs should fit in the CPU cache, but need enough rows for matrix multiplication to run at full speed.
SCORES_PER_SLAB = 2**18
MIN_QUERIES_PER_SLAB = 128
ROWS_PER_OUTPUT_BATCH = 2**15

# Single-precision prefiltering is only worthwhile when a slab has many more columns than rows.
MIN_SCREENED_COLUMNS = 1024


@dataclass(frozen=True)
class Slab:
    """The score matrix for a subset of a tile's queries (rows) against all its catalogue candidates (columns)."""

    scores: np.ndarray
    batch: BatchColumns
    queries: np.ndarray
    catalogue: np.ndarray

    def codes(self, *columns: str) -> tuple[np.ndarray, np.ndarray]:
        """Return integer codes for the query and catalogue rows. Rows that match on all ``columns`` share a code."""
        codes = self.batch.codes(*columns)
        return codes[self.queries], codes[self.catalogue]

    def values(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a column's values for the query and catalogue rows."""
        values = self.batch.values(column)
        return values[self.queries], values[self.catalogue]

    def cells_above(self, floor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, column index and score of every cell above ``floor``, in row-major order."""
        flat_indices = np.flatnonzero(self.scores > floor)
        return (
            *np.divmod(flat_indices, self.scores.shape[1]),
            self.scores.ravel()[flat_indices],
        )


@dataclass(frozen=True)
class Reduction:
    """Defines how a slab's scores are reduced to output rows."""

    # Maps a slab to equal-length arrays: row and column indices of the selected cells, then one per `yields` field.
    pick: Callable[[Slab], tuple[np.ndarray, ...]]
    yields: str = f"{SCORE_COLUMN} double"
    # Sort keys for the rows and columns of a slab, nulls last.
    order: Sequence[str] = ()
    # Maps a slab to the score below which `pick` ignores cells: a scalar, or a column vector with one value per row.
    cutoff: Callable[[Slab], np.ndarray | float] | None = None


def matched(*columns: str) -> list[str]:
    """Return the catalogue column names with the ``_matched`` suffix used in match results."""
    return [column + MATCHED_SUFFIX for column in columns]


def score_blocks(
    queries: DataFrame,
    catalogue: DataFrame,
    source: VectorSource,
    reduction: Reduction,
    tiling: Tiling,
    on: Sequence[str] = ("block",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score each query against the catalogue rows with the same join keys ``on``, then apply ``reduction``.

    Rows with a null join key or no vector produce no pairs. The result contains the query columns, the catalogue
    columns with the suffix ``_matched``, and the reduction's output fields. The join keys and the text or vector are
    dropped unless listed in ``keep``. The reduction is applied per tile, so the caller must still aggregate the
    partial results across tiles.
    """
    steps = [
        source.loader,
        partial(partition_into_tiles, queries, catalogue, source, on, tiling),
    ]
    loader, tiled_df = run_in_parallel(queries.sparkSession, steps)
    scoring_columns = {*on, source.column, source.catalogue_column}
    query_columns = [
        name for name in queries.columns if name not in scoring_columns or name in keep
    ]
    catalogue_columns = [
        name
        for name in catalogue.columns
        if name not in scoring_columns or name + MATCHED_SUFFIX in keep
    ]
    schema = StructType(
        [StructField(name, tiled_df.schema[name].dataType) for name in query_columns]
        + [
            StructField(name + MATCHED_SUFFIX, tiled_df.schema[name].dataType)
            for name in catalogue_columns
        ]
        + StructType.fromDDL(f"struct<{reduction.yields}>").fields
    )
    task = _ScoringTask(
        loader,
        reduction,
        on,
        tiling.kept_together,
        query_columns,
        catalogue_columns,
        schema.fieldNames(),
    )
    return (
        tiled_df.sortWithinPartitions(TILE)
        .select(
            *dict.fromkeys([TILE, IS_QUERY, *on, *query_columns, *catalogue_columns]),
            source.task_input().alias("_input"),
        )
        .mapInArrow(task.run, schema)
    )


@dataclass(frozen=True)
class _ScoringTask:
    """Executor-side logic for :func:`score_blocks`. Buffers one Arrow batch or one tile, whichever is larger."""

    load: VectorLoader
    reduction: Reduction
    on: Sequence[str]
    kept_together: Sequence[str]
    query_columns: list[str]
    catalogue_columns: list[str]
    output_columns: list[str]

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = [
            (column, "ascending")
            for column in (TILE, *self.on, *self.kept_together, *self.reduction.order)
        ]
        for batch in _align_batches_to_tiles(batches):
            sorted_batch = batch.sort_by(order)
            for query_indices, match_indices, *values in _rebatch_output(
                self._picks(sorted_batch)
            ):
                arrays = [
                    sorted_batch[column].take(query_indices)
                    for column in self.query_columns
                ]
                arrays += [
                    sorted_batch[column].take(match_indices)
                    for column in self.catalogue_columns
                ]
                yield pa.record_batch([*arrays, *values], names=self.output_columns)

    def _picks(self, record_batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Apply the reduction to each slab and map the selected cells to row indices in ``record_batch``."""
        batch = BatchColumns(record_batch)
        vectors = self.load(record_batch["_input"])
        valid_rows = np.flatnonzero(vectors.present)
        for tile in np.split(
            valid_rows, run_starts(batch.codes(TILE, *self.on)[valid_rows])[1:]
        ):
            is_query = batch.values(IS_QUERY)[tile]
            for slab in self._slabs(batch, vectors, tile[is_query], tile[~is_query]):
                selected_rows, selected_columns, *values = self.reduction.pick(slab)
                yield slab.queries[selected_rows], slab.catalogue[
                    selected_columns
                ], *values

    def _slabs(
        self,
        batch: BatchColumns,
        vectors: DenseVectors | SparseVectors,
        queries: np.ndarray,
        catalogue: np.ndarray,
    ) -> Iterator[Slab]:
        """Score one tile.

        Wide tiles are prefiltered in single precision. Only catalogue rows that reach some query's cutoff, allowing
        for rounding error, are rescored in double precision, which gives the same result in half the time.
        """
        if not len(queries) or not len(catalogue):
            return
        cutoff = self.reduction.cutoff
        use_prefilter = (
            cutoff
            and len(catalogue) >= MIN_SCREENED_COLUMNS
            and isinstance(vectors, DenseVectors)
        )
        scorer = (vectors.rough if use_prefilter else vectors).scorer(catalogue)
        for query_rows in self._slab_queries(batch, queries, len(catalogue)):
            slab = Slab(scorer(query_rows), batch, query_rows, catalogue)
            if not use_prefilter:
                yield slab
                continue
            lower_bound = cutoff(slab) - (2 * vectors.rough_error + 1 / SCORE_SCALE)
            candidates = catalogue[(slab.scores >= lower_bound).any(axis=0)]
            if len(candidates):
                yield Slab(
                    vectors.scorer(candidates)(query_rows),
                    batch,
                    query_rows,
                    candidates,
                )

    def _slab_queries(
        self, batch: BatchColumns, queries: np.ndarray, width: int
    ) -> list[np.ndarray]:
        queries_per_slab = max(SCORES_PER_SLAB // width, MIN_QUERIES_PER_SLAB)
        if len(queries) <= queries_per_slab:
            return [queries]
        starts = np.arange(0, len(queries), queries_per_slab)
        if self.kept_together:
            group_starts = run_starts(batch.codes(*self.kept_together)[queries])
            starts = np.unique(
                group_starts[np.searchsorted(group_starts, starts, side="right") - 1]
            )
        return np.split(queries, starts[1:])


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the sorted input so that no tile spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_tile_start = run_starts(batch[TILE].to_numpy())[-1]
        if last_tile_start or (pending and pending[0][TILE][0] != batch[TILE][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)


def _rebatch_output(
    results: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Combine small results and split large ones into batches of a suitable size for Arrow."""
    for first in results:
        buffered, n_rows = [first], len(first[0])
        while (
            n_rows < ROWS_PER_OUTPUT_BATCH
            and (result := next(results, None)) is not None
        ):
            buffered.append(result)
            n_rows += len(result[0])
        arrays = [np.concatenate(chunks) for chunks in zip(*buffered)]
        for start in range(0, n_rows, 2 * ROWS_PER_OUTPUT_BATCH):
            yield [array[start : start + 2 * ROWS_PER_OUTPUT_BATCH] for array in arrays]
