"""Merkle tree document fingerprints, built and compared using only built-in Spark functions.

The root hashes a text's sections, each section hashes its paragraphs (lines), and each paragraph hashes its sentences
(the leaves). Sections use content-defined chunking: they end at a blank line or at a paragraph selected by its hash,
one in sixteen on average. Boundaries do not depend on position, so an insertion changes only the section containing it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_prepend,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from shelfmark.llm.columns import let, null_to_empty
from shelfmark.operators.grouping import anti_join
from shelfmark.sources.scratch import materialise

SHORT_HASH_DIGITS = 32

# Matches the space after sentence-ending punctuation, or the position after its CJK equivalents, which take no space.
SENTENCE_BOUNDARY_PATTERN = r" (?<=[.!?] )|(?<=[。！？])"


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a struct of ``root`` and ``sections``.

    A section has a ``hash``, its zero-based ``first`` line and its ``paragraphs``; a paragraph has a ``hash`` and its
    ``leaves``. Paragraph hashes and leaves are 32 hex digits of SHA-256 followed by a weight: the text length plus one
    for the separator. Roots are equal if and only if the texts are. Null is treated as the empty string, which has one
    empty paragraph.
    """

    def build_sections(paragraphs: Column) -> Column:
        def build_section(start: Column, end: Column) -> Column:
            children = F.slice(paragraphs, start + 1, end - start)
            return struct(
                _node_hash("section", children["hash"]).alias("hash"),
                start.alias("first"),
                children.alias("paragraphs"),
            )

        def get_section_end(paragraph_hash: Column, line: Column) -> Column:
            return when(
                paragraph_hash.startswith("0")
                | (_node_weight(paragraph_hash) == 1)
                | (line + 1 == size(paragraphs)),
                line + 1,
            )

        return let(
            array_compact(transform(paragraphs["hash"], get_section_end)),
            lambda ends: zip_with(
                F.slice(array_prepend(ends, 0), 1, size(ends)), ends, build_section
            ),
        )

    sections = let(
        transform(split(null_to_empty(text), "\n"), _build_paragraph_node),
        build_sections,
    )
    return let(
        sections,
        lambda nodes: struct(
            _node_hash("root", nodes["hash"]).alias("root"), nodes.alias("sections")
        ),
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each document's :func:`merkle_tree` as ``tree`` and its root as ``fingerprint``, independently per row."""
    return docs.withColumn("tree", merkle_tree("text")).withColumn(
        "fingerprint", col("tree.root")
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of two texts' characters that belong to shared sentences.

    Sentences are deduplicated per text, so differences in order or repetition can only be detected from the roots.
    """
    left_leaves, right_leaves = (
        flatten(flatten(tree["sections"]["paragraphs"])["leaves"])
        for tree in (left, right)
    )
    shared_weight = _total_weight(array_intersect(left_leaves, right_leaves))
    combined_weight = _total_weight(array_distinct(left_leaves)) + _total_weight(
        array_distinct(right_leaves)
    )
    return when(left["root"] == right["root"], 1.0).otherwise(
        2 * shared_weight / combined_weight
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of a corpus at paragraph level, using only ``doc_id`` and ``tree``.

    Documents with matching roots and sections with matching hashes are skipped. Each output row has the ``doc_id``,
    the ``change`` (``removed`` or ``added``), and the paragraph's ``section``, ``line`` and ``n_chars`` in the version
    that contains it. If a document exists in only one version, all its paragraphs are reported. Paragraphs that only
    moved are not reported. Input rows are deduplicated, and rows with a null ``doc_id`` are dropped.
    """
    return _diff_paragraphs(before, after).select(
        "doc_id", "change", "section", "line", _n_chars()
    )


def locate_sentence_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff like :func:`locate_edits`, but at sentence level. ``sentence`` is the zero-based index within the line."""
    paragraphs = _diff_paragraphs(before, after).drop("hash")
    leaves = paragraphs.select(
        "*", posexplode("leaves").alias("sentence", "hash")
    ).drop("leaves")
    return _find_unmatched_nodes(leaves, "line", "sentence").select(
        "doc_id", "change", "section", "line", "sentence", _n_chars()
    )


def _diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    before, after = (
        version.filter(col("doc_id").isNotNull()).select(
            "doc_id", "tree.*", lit(change).alias("change")
        )
        for version, change in ((before, "removed"), (after, "added"))
    )
    changed_docs = anti_join(before, after, ["doc_id", "root"]).unionByName(
        anti_join(after, before, ["doc_id", "root"])
    )
    sections = changed_docs.dropDuplicates(["doc_id", "root"]).select(
        "doc_id", "change", "root", posexplode("sections").alias("section", "node")
    )
    sections = _find_unmatched_nodes(
        sections.select("*", "node.*").drop("node"), "first"
    )
    nodes = sections.select("*", posexplode("paragraphs").alias("offset", "node"))
    line = (col("first") + col("offset")).alias("line")
    return _find_unmatched_nodes(
        nodes.select("doc_id", "change", "root", "section", line, "node.*"), "line"
    )


def _find_unmatched_nodes(nodes: DataFrame, *order_cols: str) -> DataFrame:
    """Return nodes with no match in the document's other version, matching on hash and occurrence number."""
    occurrence_window = Window.partitionBy("doc_id", "hash", "change").orderBy(
        "root", *order_cols
    )
    nodes = materialise(
        nodes.withColumn("occurrence", row_number().over(occurrence_window)), "nodes"
    )
    n_versions = count("*").over(Window.partitionBy("doc_id", "hash", "occurrence"))
    return (
        nodes.withColumn("is_alone", n_versions == 1)
        .filter("is_alone")
        .drop("is_alone", "occurrence")
    )


def _build_paragraph_node(line: Column) -> Column:
    def build_parent(leaves: Column) -> Column:
        return struct(
            _append_weight(_node_hash("paragraph", leaves), line).alias("hash"),
            leaves.alias("leaves"),
        )

    return let(
        transform(
            split(line, SENTENCE_BOUNDARY_PATTERN),
            lambda text: _append_weight(sha2(text, 256), text),
        ),
        build_parent,
    )


def _append_weight(digest: Column, text: Column) -> Column:
    return concat(
        substring(digest, 1, SHORT_HASH_DIGITS), (length(text) + 1).cast("string")
    )


def _node_hash(level: str, children: Column) -> Column:
    return sha2(concat_ws(" ", lit(level), children), 256)


def _node_weight(node: Column) -> Column:
    return substr(node, lit(SHORT_HASH_DIGITS + 1)).cast("long")


def _n_chars() -> Column:
    return (_node_weight(col("hash")) - 1).alias("n_chars")


def _total_weight(leaves: Column) -> Column:
    return aggregate(
        leaves, lit(0).cast("long"), lambda total, leaf: total + _node_weight(leaf)
    )
