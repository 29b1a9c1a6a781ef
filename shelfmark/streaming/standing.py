"""Tables maintained incrementally by streaming aggregations.

Spark's state store keeps one small entry per key and emits the keys updated in each micro-batch, so only those rows
are written. Rows are partially aggregated before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shelfmark.limits import fits_broadcast
from shelfmark.operators.grouping import first_per, lookup_join, union_all
from shelfmark.operators.split import REPRESENTATIVE_ORDER
from shelfmark.operators.vector_sources import Vectoriser
from shelfmark.sources.scratch import materialise
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming.arrivals import for_each_batch
from shelfmark.taxonomy import Taxonomy

NUM_SALT_BUCKETS = 64


def maintain_query_set(
    unlabelled_df: DataFrame,
    train_df: DataFrame,
    taxonomy: Taxonomy,
    table: VersionedTable,
) -> DataStreamWriter:
    """Upsert one representative row and a row count per till description into ``table`` (key ``scan_desc``)."""
    representative = _first_row(
        ["scan_cd", "text", "block"], map(col, REPRESENTATIVE_ORDER)
    )
    descriptions_df = (
        _filter_known_blocks(unlabelled_df, train_df)
        .groupBy("scan_desc")
        .agg(representative.alias("row"), count("*").alias("n_rows"))
    )
    representatives_df = taxonomy.with_stored_names(
        descriptions_df.select("scan_desc", "row.*", "n_rows")
    )
    return for_each_batch(representatives_df, table.upsert, table.path)


def maintain_vectorised_catalogue(
    labelled_df: DataFrame,
    vectoriser: Vectoriser,
    taxonomy: Taxonomy,
    table: VersionedTable,
) -> DataStreamWriter:
    """Upsert each product's latest version and its vector (null if it has none) into ``table`` (key ``scan_cd``)."""
    newest_first = lit("1970-01-01").cast("timestamp_ntz") - col("updated_at")
    latest = _first_row(
        ["leaf", "block", "updated_at", "text"],
        [newest_first, *map(col, ("leaf", "block", "text"))],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            taxonomy.with_stored_names(
                vectoriser.vectorise(batch_df, keep_all=True).drop("text")
            ),
            batch_id,
        )

    products_df = (
        labelled_df.groupBy("scan_cd")
        .agg(latest.alias("row"))
        .select("scan_cd", "row.*")
    )
    return for_each_batch(products_df, process_batch, table.path)


def track_waiting_products(
    unlabelled_df: DataFrame,
    labelled_df: DataFrame,
    taxonomy: Taxonomy,
    blocks: VersionedTable,
    queue: VersionedTable,
) -> DataStreamWriter:
    """Track when each product was queued in its block and when a labelled row became available to match it against.

    ``blocks`` (key ``block``) stores ``opened_at``, the time of each block's first labelled row. ``queue`` (key
    ``scan_cd`` and the taxonomy's block column) stores ``queued_at`` and ``released_at``, which is null while the
    product is still waiting. If ``queue`` is bucketed by block, a micro-batch reads only the buckets of the blocks
    whose ``opened_at`` it changes.
    """
    # Drop the product key from labelled rows so that one aggregation finds the earliest time per product and per block.
    categorised_df = labelled_df.dropna(subset=["leaf"]).select("block", "updated_at")
    first_seen_df = (
        union_all(
            [unlabelled_df.select("scan_cd", "block", "updated_at"), categorised_df]
        )
        .dropna(subset=["block", "updated_at"])
        .groupBy("scan_cd", "block")
        .agg(F.min("updated_at").alias("since"))
    )
    release_time = when(
        col("opened_at").isNotNull(), greatest("queued_at", "opened_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        opened_df = batch_df.filter(col("scan_cd").isNull()).select(
            "block", col("since").alias("opened_at")
        )
        changed_df = batch_df.dropna(subset=["scan_cd"]).withColumnRenamed(
            "since", "queued_at"
        )
        known_df = blocks.read(near=batch_df)
        if known_df is not None:
            opened_df = materialise(opened_df.subtract(known_df), "new-openings")
        queued_df = (
            None
            if opened_df.isEmpty()
            else queue.read(near=taxonomy.with_stored_names(opened_df))
        )
        if queued_df is not None:
            affected_df = lookup_join(
                queued_df.withColumnRenamed(taxonomy.block, "block"),
                opened_df,
                ["block"],
            )
            changed_df = union_all(
                [
                    changed_df,
                    affected_df.filter(~release_time.eqNullSafe(col("released_at"))),
                ]
            )
            changed_df = changed_df.groupBy("scan_cd", "block").agg(
                F.min("queued_at").alias("queued_at")
            )
        blocks_df = (
            opened_df
            if known_df is None
            else first_per(opened_df.union(known_df), ["block"], ["opened_at"])
        )
        updates_df = lookup_join(changed_df, blocks_df, ["block"], "left").withColumn(
            "released_at", release_time
        )
        # Upsert the blocks last so that a batch replayed after a crash still treats its opened blocks as new.
        queue.upsert(
            materialise(
                taxonomy.with_stored_names(updates_df.drop("opened_at")),
                "queue-changes",
            ),
            batch_id,
        )
        blocks.upsert(opened_df, batch_id)

    return for_each_batch(first_seen_df, process_batch, queue.path)


def _filter_known_blocks(stream_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return the streaming rows whose block occurs in ``train_df``.

    Stateful streams run without adaptive query execution, so Spark does not handle skew in this join. The blocks are
    broadcast if they fit; otherwise the join key is salted to spread each block's rows across many tasks.
    """
    blocks_df = materialise(train_df.select("block").distinct(), "known-blocks")
    if fits_broadcast(blocks_df, "octet_length(block)"):
        return stream_df.join(broadcast(blocks_df), "block", "left_semi")
    salted_stream_df = stream_df.withColumn(
        "salt", pmod(F.hash(*stream_df.columns), lit(NUM_SALT_BUCKETS))
    )
    salted_blocks_df = blocks_df.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_stream_df.join(
        salted_blocks_df.hint("merge"), ["block", "salt"], "left_semi"
    ).drop("salt")


def _first_row(columns: Sequence[str], order: Iterable[Column]) -> Column:
    """Return an aggregate expression that selects ``columns`` from the first row by ascending ``order``, nulls last."""
    return min_by(
        struct(*columns),
        struct(*(part for key in order for part in (key.isNull(), key))),
    )
