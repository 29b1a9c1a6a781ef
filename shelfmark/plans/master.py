"""The product master: one row per product, with its category path and label origin in both taxonomies."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, nullif, struct, when

from shelfmark.concurrency import run_in_parallel
from shelfmark.operators.grouping import first_per, lookup_join, union_all
from shelfmark.plans.serving import Matcher
from shelfmark.sources.products import Products
from shelfmark.sources.scratch import materialise, scratch_scope
from shelfmark.sources.stores import Store, require_columns
from shelfmark.taxonomy import ANCESTORS, PATH

MASTER_TABLE = "product_master"

# Origins of leaves declared in the source tables, highest priority first.
DECLARED_ORIGINS = ("filed", "block")


def publish_product_master(first: Matcher, second: Matcher, store: Store) -> DataFrame:
    """Overwrite the ``product_master`` table and read it back. A failure leaves the existing table unchanged."""
    with scratch_scope(store.spark):
        store.replace(product_master(first, second), MASTER_TABLE)
    return store.read(MASTER_TABLE)


def product_master(first: Matcher, second: Matcher) -> DataFrame:
    """Build one row per product across two taxonomies, each of which uses the other's leaf as its blocking key.

    A taxonomy's leaf and ``<taxonomy>_origin`` are resolved in this order of precedence:

    * ``filed``: the product's latest leaf in that taxonomy's labelled table;
    * ``block``: its latest non-empty block in the other taxonomy's tables;
    * ``matched``: the leaf of its best match, computed only for products that are still unresolved;
    * ``none``, with null categories.

    Ancestors come from :func:`most_common_paths`, so that each leaf has a consistent path throughout the table.
    """
    matchers = (first, second)
    stated = materialise(
        _resolve_declared_leaves([first.products, second.products]), "stated-leaves"
    )
    proposals = run_in_parallel(
        stated.sparkSession,
        [partial(_proposed_leaves, matcher, stated) for matcher in matchers],
    )
    master, columns = stated, ["scan_cd"]
    for proposed in proposals:
        master = master.join(proposed, "scan_cd", "left")
    for products in (matcher.products for matcher in matchers):
        taxonomy = products.taxonomy
        declared = col(taxonomy.name)
        proposed = col(f"{taxonomy.name}_proposed")
        origin_column = f"{taxonomy.name}_origin"
        resolved_columns = {
            taxonomy.leaf: coalesce(declared["leaf"], proposed),
            origin_column: coalesce(
                declared["origin"],
                when(proposed.isNotNull(), "matched").otherwise("none"),
            ),
        }
        paths = taxonomy.with_stored_names(most_common_paths(products.filed))
        master = lookup_join(
            master.withColumns(resolved_columns), paths, [taxonomy.leaf], "left"
        )
        columns += [*taxonomy.levels.values(), origin_column]
    return master.select(*columns)


def most_common_paths(labelled: DataFrame) -> DataFrame:
    """Return the most frequent ancestor path for each leaf.

    Ties are broken by ancestor name in ascending order, nearest ancestor first and nulls last.
    """
    return first_per(
        labelled.groupBy(*PATH).count(), ["leaf"], [desc("count"), *ANCESTORS]
    ).drop("count")


def _resolve_declared_leaves(inputs: Sequence[Products]) -> DataFrame:
    """Return each product's highest-priority declared leaf, or null, in one struct column per taxonomy.

    All four tables are aggregated in a single shuffle.
    """
    candidates = []
    for current, other in zip(inputs, reversed(inputs)):
        labelled = require_columns(
            current.labelled, current.taxonomy.labelled_table, ["updated_at"]
        )
        unlabelled = require_columns(
            current.unlabelled, current.taxonomy.unlabelled_table, ["updated_at"]
        )
        block_leaf = _leaf_priority_struct("block", nullif("block", lit(""))).alias(
            other.taxonomy.name
        )
        candidates.append(
            labelled.select(
                "scan_cd",
                block_leaf,
                _leaf_priority_struct("filed", col("leaf")).alias(
                    current.taxonomy.name
                ),
            )
        )
        candidates.append(unlabelled.select("scan_cd", block_leaf))
    taxonomy_names = [products.taxonomy.name for products in inputs]
    return (
        union_all(candidates)
        .groupBy("scan_cd")
        .agg(*(F.min(name).alias(name) for name in taxonomy_names))
    )


def _leaf_priority_struct(origin: str, leaf: Column) -> Column:
    """Build a sortable struct for a declared leaf, or null if the leaf is null.

    Structs sort by origin priority, then by ``updated_at`` descending with nulls last, then by leaf name.
    """
    age = lit("1970-01-01").cast("timestamp_ntz") - col("updated_at").cast(
        "timestamp_ntz"
    )
    fields = {
        "trust": lit(DECLARED_ORIGINS.index(origin)),
        "is_undated": age.isNull(),
        "age": age,
        "leaf": leaf,
        "origin": lit(origin),
    }
    return when(
        leaf.isNotNull(), struct(*(value.alias(name) for name, value in fields.items()))
    )


def _proposed_leaves(matcher: Matcher, stated: DataFrame) -> DataFrame:
    name = matcher.products.taxonomy.name
    unlabelled = matcher.products.unlabelled.select("scan_cd", "block", "text")
    unresolved_keys = stated.filter(col(name).isNull()).select("scan_cd")
    unresolved = materialise(
        lookup_join(unlabelled, unresolved_keys, ["scan_cd"], "left_semi"),
        "without-leaf",
    )
    return matcher.best_categories(unresolved).select(
        "scan_cd", col("leaf").alias(f"{name}_proposed")
    )
