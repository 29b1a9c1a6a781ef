"""Partition the comparisons within each block into *tiles* of bounded size.

A normal-sized block is a single tile. A large block is split into a grid: each query is assigned to one grid row and
each catalogue row to one grid column. Every pair then occurs in exactly one tile, and no task holds the whole block::

                       catalogue part 0   catalogue part 1   catalogue part 2
    queries, part 0         tile 0             tile 1             tile 2
    queries, part 1         tile 3             tile 4             tile 5

Block skew is often caused by duplicates, so a search may *prune* large blocks first. A million catalogue products
with the same description then cost no more than a few.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.limits import BROADCAST_BYTES, TILE_ROWS
from shelfmark.operators.grouping import lookup_join, union_all
from shelfmark.operators.vector_sources import VectorSource
from shelfmark.sources.scratch import materialise

# Columns added by tiling. Tile IDs can collide across blocks, although this is very rare.
IS_QUERY, TILE = "_is_query", "_tile"

# Columns that pruning uses to identify rows with the same vector: the signature and its hash.
SIGNATURE, DIGEST = "_signature", "_digest"

GRID_ROW_BYTES = 64
TILES_PER_CORE = 2

# Removes rows from one side of the large blocks without changing the search result. Takes that side's rows and the
# key columns on which two rows must be equal to have the same matches and scores.
RowPruner = Callable[[DataFrame, Sequence[str]], DataFrame]


def drop_repeats(rows: DataFrame, alike: Sequence[str]) -> DataFrame:
    """Drop exact duplicates. This is the :data:`RowPruner` for searches that are unaffected by duplicate rows."""
    return rows.drop(DIGEST, SIGNATURE).distinct()


@dataclass(frozen=True)
class Tiling:
    """Per-search options and constraints for splitting large blocks into tiles."""

    thin_queries: RowPruner | None = None
    thin_catalogue: RowPruner | None = None
    # Side length of the smallest block worth splitting, as a fraction of the maximum tile side length. The more
    # pairs a search emits as rows, the lower this should be.
    shortest_side: float = 1 / 2
    # Rows from the same side and block with equal values in these columns are always assigned to the same tiles.
    kept_together: Sequence[str] = ()


def partition_into_tiles(
    queries: DataFrame,
    catalogue: DataFrame,
    source: VectorSource,
    on: Sequence[str],
    tiling: Tiling,
) -> DataFrame:
    """Union both sides and partition by :data:`TILE`, replicating each row to every tile it belongs to."""
    rows = _union_with_block_hash(queries, catalogue, on)
    grids = _plan_large_block_grids(rows, tiling)
    if grids is not None:
        skewed = lookup_join(rows, grids, ["_block"], "left_semi")
        skewed = _union_with_block_hash(
            _prune_rows(
                skewed.filter(col(IS_QUERY)).select(*queries.columns),
                tiling.thin_queries,
                source,
                on,
            ),
            _prune_rows(
                skewed.filter(~col(IS_QUERY)).select(*catalogue.columns),
                tiling.thin_catalogue,
                source,
                on,
            ),
            on,
        )
        # Salting with row IDs distributes even exact duplicates across the grid. Materialise the IDs before any
        # shuffle depends on them, because a retried task might generate different ones.
        salt = (
            xxhash64(*tiling.kept_together)
            if tiling.kept_together
            else monotonically_increasing_id()
        )
        skewed = materialise(skewed.withColumn("_place", salt), "large-blocks")
        rows = union_all([lookup_join(rows, grids, ["_block"], "left_anti"), skewed])
        if tiling.thin_queries or tiling.thin_catalogue:
            grids = _plan_large_block_grids(skewed, tiling)

    rows = source.before_shuffle(rows)
    if grids is None:
        return _repartition_tiles(
            rows.withColumnRenamed("_block", TILE), has_grids=False
        )
    exploded = lookup_join(rows, grids, ["_block"], "left").withColumn(
        "_number", explode(_tile_numbers())
    )
    return _repartition_tiles(
        exploded.withColumn(TILE, shiftright("_block", 1) + col("_number")),
        has_grids=True,
    )


def _repartition_tiles(tiles: DataFrame, has_grids: bool) -> DataFrame:
    """Assign tiles to partitions round-robin, which balances a grid's few expensive tiles better than hashing.

    Adaptive query execution coalesces partitions by byte size, which underestimates the cost of scoring. Coalescing
    is only allowed if all tiles are small and there are more partitions than cores.
    """
    spark = tiles.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not has_grids and n_partitions > spark.sparkContext.defaultParallelism:
        return tiles.repartition(TILE)
    return tiles.repartitionById(
        n_partitions, pmod(TILE, lit(n_partitions)).cast("int")
    )


def _union_with_block_hash(
    queries: DataFrame, catalogue: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Union both sides, drop rows with a null blocking key, and add the key's hash as ``_block``.

    Hash collisions are harmless: the colliding blocks only share grid dimensions.
    """
    rows = union_all(
        [
            queries.withColumn(IS_QUERY, lit(True)),
            catalogue.withColumn(IS_QUERY, lit(False)),
        ]
    )
    return rows.dropna(subset=list(on)).withColumn("_block", xxhash64(*on))


def _prune_rows(
    df: DataFrame, pruner: RowPruner | None, source: VectorSource, on: Sequence[str]
) -> DataFrame:
    if pruner is None:
        return df
    # With the hash as the first sort key, Spark resolves almost all comparisons without reading a text or a vector.
    with_signature = df.withColumn(SIGNATURE, source.signature(df)).withColumn(
        DIGEST, xxhash64(SIGNATURE)
    )
    return pruner(with_signature, [DIGEST, *on, SIGNATURE]).select(*df.columns)


def _plan_large_block_grids(rows: DataFrame, tiling: Tiling) -> DataFrame | None:
    """Return the grid ``_height`` and ``_width`` for each block that needs splitting, or ``None`` if none does.

    Larger tiles replicate fewer rows, so tile size grows up to the limit once there are enough tiles to use all cores.
    """
    spark = rows.sparkSession
    max_side = TILE_ROWS.of(spark)
    min_side = math.ceil(max_side * tiling.shortest_side)
    target_tiles = TILES_PER_CORE * spark.sparkContext.defaultParallelism
    side_expr = (
        f"least(greatest(sqrt(n_pairs / {target_tiles}), {min_side}), {max_side})"
    )
    grids = (
        rows.groupBy("_block")
        .agg(
            count_if(IS_QUERY).alias("n_queries"),
            count_if(~col(IS_QUERY)).alias("n_catalogue"),
        )
        .selectExpr("*", "double(n_queries) * n_catalogue AS n_pairs")
        .filter(f"n_pairs > {min_side**2} OR n_queries + n_catalogue > {2 * max_side}")
        .selectExpr(
            "_block",
            f"greatest(ceil(n_queries / {side_expr}), 1) AS _height",
            f"greatest(ceil(n_catalogue / {side_expr}), 1) AS _width",
        )
    )
    max_broadcast_rows = BROADCAST_BYTES.of(spark) // GRID_ROW_BYTES
    collected = grids.limit(max_broadcast_rows + 1).toArrow()
    if len(collected) > max_broadcast_rows:
        return materialise(grids, "grids")
    return broadcast(spark.createDataFrame(collected)) if len(collected) else None


def _tile_numbers() -> Column:
    """Return the row-major tile numbers for a query's grid row or a catalogue row's grid column."""
    height, width = (coalesce(dim, lit(1)) for dim in ("_height", "_width"))
    row_index, column_index = (
        pmod(zeroifnull("_place"), dim) for dim in (height, width)
    )
    row_tiles = sequence(row_index * width, (row_index + 1) * width - 1)
    column_tiles = sequence(column_index, column_index + (height - 1) * width, width)
    return when(col(IS_QUERY), row_tiles).otherwise(column_tiles)
