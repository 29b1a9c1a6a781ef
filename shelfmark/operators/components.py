"""Connected components, for grouping records that are linked directly or transitively.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Neither step increases the edge count, and both need only a node's minimum neighbour, so a high-degree
node costs no more than an aggregation. Between iterations each task also contracts the paths within its partition,
which eliminates most iterations.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode, when

from shelfmark.functions.scores import min_passing_score
from shelfmark.operators.grouping import first_per, lookup_join
from shelfmark.operators.scoring import Reduction, Slab, score_blocks
from shelfmark.operators.tiling import Tiling, drop_repeats
from shelfmark.operators.vector_sources import VectorSource
from shelfmark.sources.scratch import discard, materialise

EDGES_PER_CONTRACTION = 2**20


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node ID in it) and ``component_size``.

    ``nodes`` has one row per node. ``edges`` has two columns, one for each endpoint.
    """
    stars = _contract_to_stars(edges)
    sizes = stars.groupBy(col("low").alias("component")).agg(
        (count("*") + 1).alias("component_size")
    )
    return lookup_join(
        _assign_component_ids(nodes, stars), sizes, ["component"], "left"
    ).fillna({"component_size": 1})


def with_component(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` as in :func:`connected_components`, without the sizes. A ``node`` may have several rows."""
    return _assign_component_ids(rows, _contract_to_stars(edges))


def build_similarity_edges(
    products: DataFrame, source: VectorSource, threshold: float
) -> DataFrame:
    """Build a sparse edge list with the same components as all within-block pairs scoring at least ``threshold``.

    Each tile links a product to the minimum product in its local component, so a thousand variants of one product
    produce a thousand distinct edges instead of a million. Products with identical content are deduplicated on the
    catalogue side, where one representative is enough.
    """
    products = products.select("scan_cd", "block", source.column)
    min_score = min_passing_score(threshold)
    anchor_schema = f"anchor {products.schema['scan_cd'].dataType.simpleString()}"
    reduction = Reduction(
        partial(_select_representative_pairs, floor=min_score),
        anchor_schema,
        order=["scan_cd"],
        cutoff=lambda _: min_score,
    )
    pairs = score_blocks(
        products,
        products,
        source,
        reduction,
        Tiling(drop_repeats, partial(first_per, order=["scan_cd"])),
    )
    return pairs.select(
        explode(array("scan_cd", "scan_cd_matched")).alias("scan_cd"), "anchor"
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract the graph until every non-root node has a single edge, to the minimum node in its component."""
    stars = _contract_locally(edges.toDF("high", "low"))
    while not _is_star_forest(stars):
        previous = stars
        stars = _contract_locally(_small_star(_large_star(stars)))
        discard(previous)
    return stars


def _assign_component_ids(rows: DataFrame, stars: DataFrame) -> DataFrame:
    members = lookup_join(rows, stars.toDF("node", "component"), ["node"], "left")
    return members.withColumn("component", coalesce("component", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return lookup_join(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), col("lowest").alias("low")
    )


def _contract_locally(edges: DataFrame) -> DataFrame:
    edges = edges.filter(col("high") != col("low")).distinct()
    return materialise(edges.mapInArrow(_contract_edge_batches, edges.schema), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node has either only incoming edges or exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("n_edges")
    )
    return degrees.filter((col("points") == 1) & (col("n_edges") > 1)).isEmpty()


def _contract_edge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded chunks, linking each node directly to the minimum node in its local component."""
    batches = iter(batches)
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < EDGES_PER_CONTRACTION
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        edges = pa.concat_batches(buffered)
        nodes = pa.concat_arrays(edges.columns).unique().sort()
        roots = label_components(
            *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
            len(nodes),
        )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], names=["high", "low"]
        )


def label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the minimum node in its connected component. Nodes are numbered from 0."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(
            parents,
            np.maximum(left, right),
            np.minimum(left, right).astype(parents.dtype),
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parents


def _select_representative_pairs(slab: Slab, floor: float) -> tuple[np.ndarray, ...]:
    """Select one pair scoring above ``floor`` per row and per column, if any, with its component's minimum product."""
    is_match = slab.scores > floor
    n_rows, n_columns = is_match.shape
    match_rows, match_columns = np.divmod(np.flatnonzero(is_match), n_columns)
    roots = label_components(match_columns, match_rows + n_columns, n_columns + n_rows)
    linked_rows = np.flatnonzero(is_match.any(axis=1))
    linked_columns = np.flatnonzero(is_match.any(axis=0))
    rows = np.concatenate([linked_rows, is_match.argmax(axis=0)[linked_columns]])
    columns = np.concatenate([is_match.argmax(axis=1)[linked_rows], linked_columns])
    return rows, columns, slab.values("scan_cd")[1][roots[columns]]
