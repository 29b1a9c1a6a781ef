"""An inverted file (IVF) index that prunes most candidate pairs in a block, at a small cost in recall.

For a block with ``n`` catalogue rows, about ``sqrt(n) / 2`` are sampled as centres, and every row is assigned to the
*cell* of its nearest centre. A query probes its own cell and any cell whose centre scores at most ``probe_factor * d``
lower, where ``d`` is the maximum distance of an acceptable match. A higher minimum score therefore means fewer probes.
A probe factor of 2 gives exact results by the Cauchy-Schwarz inequality. A much lower one loses little recall, because
the vector from a query to its match is rarely aligned with the vector between two centres.

The same method applies to blocks of all sizes, and the number of probes per query is not capped.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, pmod, sqrt, xxhash64

from shelfmark.functions.scores import SCORE_SCALE, SCORE_COLUMN
from shelfmark.operators.grouping import (
    rebalance_for_parallelism,
    first_per,
    lookup_join,
    union_all,
)
from shelfmark.operators.match import best_matches
from shelfmark.operators.scoring import Reduction, Slab, score_blocks
from shelfmark.operators.tiling import Tiling
from shelfmark.operators.vector_sources import TextToVectorSource, Vectoriser
from shelfmark.sources.scratch import materialise

CELL_KEYS = ("block", "cell")
QUERY_KEYS = ("scan_cd", "block", "text")

# The default probe factor gives about 98% recall with many cells at this dimensionality. It is scaled up for fewer
# dimensions, where random directions align more often, and for few cells, where one bad boundary costs more recall.
REACH, REACH_DIMENSIONS = 0.25, 64


@dataclass(frozen=True)
class CellIndex:
    """Index of the distinct ``queries`` and ``catalogue`` rows eligible for matching, each assigned to a ``cell``."""

    queries: DataFrame
    catalogue: DataFrame
    centres: DataFrame
    vectoriser: Vectoriser

    @classmethod
    def of(
        cls, unlabelled: DataFrame, labelled: DataFrame, vectoriser: Vectoriser
    ) -> "CellIndex":
        centres = materialise(
            _select_cell_centres(labelled, vectoriser), "cell-centres"
        )
        combined = union_all(
            [
                unlabelled.select(*QUERY_KEYS, lit(True).alias("is_query")),
                labelled.select(*QUERY_KEYS, "leaf"),
            ]
        )
        assignments = best_matches(
            combined, centres, TextToVectorSource(vectoriser), per=combined.columns
        )
        assignments = materialise(
            assignments.withColumnsRenamed(
                {"cell_matched": "cell", SCORE_COLUMN: "centre_score"}
            ),
            "cell-members",
        )
        queries = assignments.filter("is_query").select(
            *QUERY_KEYS, "cell", "centre_score"
        )
        catalogue = assignments.filter("is_query IS NULL").select(
            "scan_cd", "leaf", *CELL_KEYS, "text"
        )
        return cls(queries, catalogue, centres, vectoriser)

    def further_visits(
        self, queries: DataFrame, min_score: Column, probe_factor: float = REACH
    ) -> DataFrame:
        """Return one row per query and additional ``cell`` that may contain a match scoring at least ``min_score``.

        ``queries`` must be a subset of this index's queries.
        """
        for centre in self.centres.take(1):
            probe_factor *= max(REACH_DIMENSIONS / len(centre.features), 1) ** 0.5
        max_distance = sqrt(greatest(2 - 2 * min_score, lit(0)))
        margin = (probe_factor * max_distance + 1 / SCORE_SCALE).alias("margin")
        active_queries = queries.filter(min_score <= 1).select(
            *QUERY_KEYS, "cell", "centre_score", margin
        )
        source = TextToVectorSource(self.vectoriser)
        reduction = Reduction(_find_neighbouring_cells)
        probes = score_blocks(
            active_queries, self.centres, source, reduction, Tiling(), keep=QUERY_KEYS
        )
        return materialise(
            probes.select(*QUERY_KEYS, col("cell_matched").alias("cell")), "cell-visits"
        )


def _select_cell_centres(labelled: DataFrame, vectoriser: Vectoriser) -> DataFrame:
    """Hash each block's texts into one bucket per cell and pick one centre per bucket, as ``block, cell, features``."""
    n_cells = labelled.groupBy("block").agg(ceil(sqrt(count("*")) / 2).alias("n_cells"))
    candidates = vectoriser.vectorise(
        rebalance_for_parallelism(labelled.select("block", "text")), ["n_found"]
    )
    bucketed = lookup_join(candidates, n_cells, ["block"]).withColumn(
        "cell", pmod(F.hash("text"), "n_cells")
    )
    return vectoriser.vectorise(
        first_per(bucketed, CELL_KEYS, [xxhash64("text"), "text"])
    ).select(*CELL_KEYS, "features")


def _find_neighbouring_cells(slab: Slab) -> tuple[np.ndarray, ...]:
    query_cells, cells = slab.values("cell")
    thresholds = slab.values("centre_score")[0] - slab.values("margin")[0] * (
        1 + 2 / len(cells)
    )
    rows, columns = np.nonzero(
        (slab.scores >= thresholds[:, None]) & (query_cells[:, None] != cells)
    )
    return rows, columns, slab.scores[rows, columns]
