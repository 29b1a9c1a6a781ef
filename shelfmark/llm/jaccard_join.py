"""Similarity self-join that finds near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are merged first. An :mod:`LSH forest <shelfmark.llm.lsh_forest>` generates candidate pairs among the
distinct texts, and each pair is verified on its full shingle sets. Candidate pairs are never materialised as rows:
texts are shuffled into tiles of bounded size, and each tile returns one row per text. This distributes a large group
of near duplicates across many tasks.

In all functions, words are case-sensitive and delimited by ASCII whitespace. A text shorter than the shingle width
forms a single shingle. A text with no words, including null, matches nothing. Repeated rows count as duplicates of
each other, and ``doc_id`` may be null or non-unique.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.llm.columns import with_lookup_struct, text_digest, unused_name
from shelfmark.llm.lsh_forest import (
    LshForest,
    neighbourhoods,
    prefix_lengths,
    prefix_shifts,
)
from shelfmark.llm.overlaps import SimilarPairs, verify
from shelfmark.llm.sieve import split_by_bloom_filter
from shelfmark.operators.components import label_components, with_component
from shelfmark.operators.grouping import (
    most_frequent,
    first_per,
    lookup_join,
    semi_join,
    union_all,
)
from shelfmark.sources.scratch import materialise, scratch_scope

# Approximate maximum texts and shingles per tile side. A single long text may exceed the shingle limit.
TILE_TEXTS, TILE_SHINGLES = 2**10, 2**19


def jaccard_join(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Add each document's number of similar documents (``n_links``) and its cluster's ``class_id`` and ``class_size``.

    A cluster is a connected component of the similarity graph, identified by its lowest ``doc_id``. The cost of
    counting is proportional to the number of links between distinct texts; :func:`drop_near_duplicates` avoids it.
    """
    with scratch_scope(docs.sparkSession) as scope:
        index = _Index.of(docs, forest)
        clusters = scope.keep(
            index.classes(index.link_summaries(index.members, lit(True)))
        )
    cluster_col = unused_name("class")
    joined_df = with_lookup_struct(
        docs, text_digest("text"), clusters, col("digest"), cluster_col
    )
    defaults = {"class_id": col("doc_id"), "class_size": lit(1), "n_links": lit(0)}
    return joined_df.withColumns(
        {name: coalesce(col(cluster_col)[name], defaults[name]) for name in defaults}
    ).drop(cluster_col)


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep one row per :func:`jaccard_join` cluster, choosing the lowest ``doc_id`` (nulls last)."""
    with scratch_scope(docs.sparkSession) as scope:
        index = _Index.of(docs, forest)
        clusters = scope.keep(index.classes(index.spanning_links())).select(
            "digest", "class_id", "component"
        )
    packed_df = docs.select(
        struct("*").alias("row"), text_digest("text").alias("digest")
    )
    candidates, unique_df = split_by_bloom_filter(packed_df, clusters, "digest")
    is_unique = col("component").isNull()
    has_lowest_id = col("row.doc_id").eqNullSafe(col("class_id"))
    filtered_df = materialise(
        lookup_join(candidates, clusters, ["digest"], "left").filter(
            is_unique | has_lowest_id
        ),
        "survivors",
    )
    representatives = first_per(
        filtered_df.filter(~is_unique),
        ["component"],
        ["digest", xxhash64(to_json("row"))],
    )
    return union_all(
        df.select("row")
        for df in (unique_df, filtered_df.filter(is_unique), representatives)
    ).select("row.*")


def find_similar_pairs(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Return pairs as ``doc_id <= other_id`` with their ``similarity``. Exact duplicates use their lowest ``doc_id``.

    Unlike with :func:`jaccard_join`, the output grows quadratically with the size of a near-duplicate group.
    """
    index = _Index.of(docs, forest)
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    schema = f"one {id_type}, other {id_type}, similarity double"
    pairs = index.verified(index.members, lit(True), _build_pairs_table, schema)
    sorted_ids = sort_array(array("one", "other"))
    return pairs.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
    )


@dataclass(frozen=True)
class _Index:
    """LSH index of a corpus, used to verify candidate pairs.

    ``texts`` has one row per distinct text with any words: its sketch, lowest ``doc_id`` and row count (``copies``).
    ``members`` holds the forest's neighbourhoods, with each text's ``load``: the fraction of a tile side it occupies.
    ``bodies`` holds the full text of every member.
    """

    forest: LshForest
    prefix_lengths: list[int]
    texts: DataFrame
    members: DataFrame
    bodies: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, forest: LshForest) -> "_Index":
        docs = docs.select("doc_id", "text", text_digest("text").alias("digest"))
        texts = materialise(
            docs.select("doc_id", "digest", forest.sketch("text").alias("sketch"))
            .filter("sketch.n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                any_value("sketch").alias("sketch"),
            )
            .select(
                monotonically_increasing_id().alias("text_id"),
                "digest",
                "doc_id",
                "copies",
                "sketch.*",
            ),
            "sketches",
        )
        lengths = prefix_lengths(forest, texts)
        load = least(
            greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_TEXTS)), lit(1)
        )
        loads = texts.select("text_id", load.cast("decimal(10, 9)").alias("load"))
        members = materialise(
            lookup_join(neighbourhoods(forest, texts, lengths), loads, ["text_id"]),
            "neighbourhoods",
        )

        member_texts = materialise(
            semi_join(texts, members, ["text_id"]), "wanted-texts"
        )
        candidates, _ = split_by_bloom_filter(docs, member_texts, "digest")
        join_key = struct("digest", "doc_id").alias("first")
        member_texts = member_texts.select(
            join_key, "text_id", "doc_id", "copies", "labels"
        )
        bodies = (
            lookup_join(candidates.select(join_key, "text"), member_texts, ["first"])
            .drop("first")
            .distinct()
        )
        return cls(forest, lengths, texts, members, materialise(bodies, "candidates"))

    def verified(
        self, members: DataFrame, is_probe: Column, report: Callable, schema: str
    ) -> DataFrame:
        """Apply ``report`` to each tile and its verified links. Each link to a probe member is in exactly one tile.

        Each neighbourhood is split into chunks, with the chunks of members matching ``is_probe`` numbered first. A
        tile pairs a probe chunk with any chunk of the same neighbourhood.
        """
        members = members.withColumn("is_open", is_probe).select(
            "anchor", "text_id", "trees", "load", "is_open"
        )
        is_probe, n_probe_chunks, n_other_chunks = (
            col("is_open"),
            col("n_open"),
            col("n_others"),
        )
        count_exprs = (
            ceil(F.sum(when(side, col("load")).otherwise(0))).cast("int")
            for side in (is_probe, ~is_probe)
        )
        chunk_counts = (
            members.groupBy("anchor")
            .agg(*count_exprs)
            .toDF("anchor", "n_open", "n_others")
            .filter(n_probe_chunks > 0)
        )
        id_hash = xxhash64("text_id")
        tiles = (
            lookup_join(
                lookup_join(members, chunk_counts, ["anchor"]), self.bodies, ["text_id"]
            )
            .withColumn(
                "part",
                when(is_probe, pmod(id_hash, n_probe_chunks)).otherwise(
                    n_probe_chunks + pmod(id_hash, n_other_chunks)
                ),
            )
            .withColumn(
                "meets",
                explode(
                    sequence(
                        lit(0),
                        n_probe_chunks
                        + when(is_probe, n_other_chunks).otherwise(0)
                        - 1,
                    )
                ),
            )
            .withColumns(
                {"left": least("part", "meets"), "right": greatest("part", "meets")}
            )
        )
        process_tile = partial(
            _verify_and_report_tile,
            report,
            self.forest,
            prefix_shifts(self.prefix_lengths),
        )
        return tiles.groupBy("anchor", "left", "right").applyInArrow(
            lambda tile: process_tile(tile), schema
        )

    def link_summaries(self, members: DataFrame, is_probe: Column) -> DataFrame:
        summaries = self.verified(
            members,
            is_probe,
            _summarise_links,
            "text_id long, joined_to long, n_links long",
        )
        return materialise(summaries, "links")

    def spanning_links(self) -> DataFrame:
        """Return a subset of the links that yields the same connected components as the full set.

        In each neighbourhood, a chunk-sized sample is first compared with all members. This usually merges a large
        group of near duplicates into one component, so only texts outside it still need comparing with the rest.
        """
        chunk_counts = self.members.groupBy("anchor").agg(
            ceil(F.sum("load")).cast("int").alias("n_parts")
        )
        members = lookup_join(self.members, chunk_counts, ["anchor"])
        is_sampled = pmod(F.hash("text_id"), "n_parts") == 0
        sample_links = self.link_summaries(members, is_sampled)
        remaining = members.filter(~is_sampled)
        if chunk_counts.filter("n_parts > 1").isEmpty():
            return sample_links
        remaining = with_component(
            remaining.withColumn("node", col("text_id")),
            sample_links.select("text_id", "joined_to"),
        )
        remaining = materialise(remaining, "scouted-classes")
        component_sizes = remaining.groupBy("anchor", "component").count()
        largest_components = component_sizes.groupBy("anchor").agg(
            most_frequent("component", "count").alias("largest")
        )
        is_outside_largest = col("component") != col("largest")
        return sample_links.union(
            self.link_summaries(
                lookup_join(remaining, largest_components, ["anchor"]),
                is_outside_largest,
            )
        )

    def classes(self, summaries: DataFrame) -> DataFrame:
        """Return one cluster assignment per ``digest`` for texts that have an exact or near duplicate."""
        link_counts = summaries.groupBy("text_id").agg(
            F.sum("n_links").alias("n_links")
        )
        linked_texts = (
            self.texts.join(link_counts, "text_id", "left")
            .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
            .filter("n_links > 0")
            .select(
                col("text_id").alias("node"), "digest", "doc_id", "copies", "n_links"
            )
        )
        texts = materialise(
            with_component(linked_texts, summaries.select("text_id", "joined_to")),
            "linked-texts",
        )
        clusters = texts.groupBy("component").agg(
            F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
        )
        return materialise(
            lookup_join(
                texts.drop("node", "doc_id", "copies"), clusters, ["component"]
            ),
            "classes",
        )


def _verify_and_report_tile(
    report: Callable, forest: LshForest, shifts: np.ndarray, rows: pa.Table
) -> pa.Table:
    tile = pa.concat_batches(rows.to_batches())
    is_left, is_right = (
        tile["part"].to_numpy() == tile[side].to_numpy() for side in ("left", "right")
    )
    return report(tile, verify(tile, is_left, is_right, forest, shifts))


def _summarise_links(tile: pa.RecordBatch, links: SimilarPairs) -> pa.Table:
    """Return each linked text's number of linked documents and its component representative within this tile."""
    ids, doc_counts, (left, right, _) = (
        tile["text_id"].to_numpy(),
        tile["copies"].to_numpy(),
        links,
    )
    n_links = np.bincount(left, doc_counts[right], len(ids)) + np.bincount(
        right, doc_counts[left], len(ids)
    )
    component_ids = ids[label_components(left, right, len(ids))]
    return pa.table(
        {
            "text_id": ids,
            "joined_to": component_ids,
            "n_links": n_links.astype(np.int64),
        }
    ).filter(n_links > 0)


def _build_pairs_table(tile: pa.RecordBatch, links: SimilarPairs) -> pa.Table:
    ids = tile["doc_id"]
    return pa.table(
        {
            "one": ids.take(links.left),
            "other": ids.take(links.right),
            "similarity": links.similarity,
        }
    )
