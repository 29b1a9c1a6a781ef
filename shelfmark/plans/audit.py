"""Data quality checks on the product tables, to catch issues before they affect published categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.functions.text import has_letter
from shelfmark.operators.grouping import most_frequent, pad_groups, union_all
from shelfmark.operators.periods import build_validity_periods
from shelfmark.operators.split import current_rows
from shelfmark.sources.products import LABELLED_ROLES, UNLABELLED_ROLES, stored_columns
from shelfmark.sources.stores import Store, require_columns
from shelfmark.taxonomy import DESC_TYPES, Taxonomy

# Log2 of the number of registers per HyperLogLog sketch. 2^14 keeps the standard error below one percent.
SKETCH_PRECISION = 14


def audit_inputs(store: Store, taxonomies: Sequence[Taxonomy]) -> DataFrame:
    """Return one row of counts per product table: duplicates, null leaves and blocks, unusable text, and overlap.

    Raises :class:`~shelfmark.sources.stores.MissingColumnError` if a table is missing a column required by any run.
    """
    tables = {
        name: _flag_quality_issues(store, taxonomy, name)
        for taxonomy in taxonomies
        for name in taxonomy.product_tables
    }
    issue_columns = ("n_null_leaf", "n_null_block", "n_no_text")
    product_keys = ("taxonomy", "table_name", "scan_cd")
    products = (
        union_all(tables.values())
        .groupBy(*product_keys)
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct("fingerprint").alias("n_distinct"),
            *(count_if(column).alias(column) for column in issue_columns),
        )
        .withColumn(
            "n_tables", F.count("*").over(Window.partitionBy("taxonomy", "scan_cd"))
        )
    )

    def sum_or_zero(count: Column | str) -> Column:
        return zeroifnull(F.sum(count))

    is_labelled = col("table_name").isin(
        [taxonomy.labelled_table for taxonomy in taxonomies]
    )
    return (
        pad_groups(products, "table_name", tables)
        .groupBy("table_name")
        .agg(
            sum_or_zero("n_rows").alias("n_rows"),
            F.count("scan_cd").alias("n_products"),
            sum_or_zero(col("n_rows") - col("n_distinct")).alias("n_repeated"),
            when(is_labelled, sum_or_zero("n_null_leaf")).alias("n_null_leaf"),
            sum_or_zero("n_null_block").alias("n_null_block"),
            sum_or_zero("n_no_text").alias("n_no_text"),
            sum_or_zero(when(col("n_tables") > 1, col("n_rows"))).alias("n_in_both"),
        )
    )


def ambiguous_descriptions(labelled: DataFrame) -> DataFrame:
    """Find till descriptions shared by multiple products and leaves, for which no single product is representative."""
    labels = labelled.select("scan_desc", "leaf", "scan_cd").dropna().distinct()
    leaf_stats = (
        labels.groupBy("scan_desc", "leaf")
        .count()
        .groupBy("scan_desc")
        .agg(
            F.count("*").alias("n_leaves"),
            most_frequent("leaf", "count").alias("top_leaf"),
            F.max("count").alias("n_top"),
        )
    )
    product_counts = labels.groupBy("scan_desc").agg(
        count_distinct("scan_cd").alias("n_products")
    )
    return product_counts.filter("n_products > 1").join(
        leaf_stats.filter("n_leaves > 1"), "scan_desc"
    )


def cross_table_mismatches(mch: DataFrame, sdm: DataFrame) -> DataFrame:
    """Find products whose current leaf in one labelled table differs from their current block in the other."""

    def get_current_labels(labelled: DataFrame, prefix: str) -> DataFrame:
        df = current_rows(labelled, ["leaf", "block"]).select(
            "scan_cd", "leaf", "block"
        )
        return df.toDF("scan_cd", f"{prefix}_leaf", f"{prefix}_block")

    joined = get_current_labels(mch, "mch").join(
        get_current_labels(sdm, "sdm"), "scan_cd"
    )
    return joined.filter("mch_leaf <> sdm_block OR sdm_leaf <> mch_block")


def category_history(labelled: DataFrame) -> DataFrame:
    """Return the validity periods of each product's leaves. If versions share a timestamp, use the lowest leaf."""
    versions = (
        labelled.dropna(subset=["updated_at"])
        .groupBy("scan_cd", "updated_at")
        .agg(F.min("leaf").alias("leaf"))
    )
    return build_validity_periods(
        versions, "scan_cd", "updated_at", "leaf"
    ).withColumnRenamed("previous", "previous_leaf")


def estimate_backlog(unlabelled: DataFrame) -> DataFrame:
    """Count rows and estimate distinct products and till descriptions, per block and in total.

    The total merges the blocks' HyperLogLog sketches, so the table is read once and the counted keys are not shuffled.
    """
    # Hash the values first, because the sketches ignore empty strings, which are valid descriptions here.
    metrics = {"n_products": "scan_cd", "n_descriptions": "scan_desc"}
    hashes = {
        name: when(col(column).isNotNull(), xxhash64(column))
        for name, column in metrics.items()
    }
    block_stats = unlabelled.groupBy("block").agg(
        lit(False).alias("is_total"),
        F.count("*").alias("n_rows"),
        *(
            hll_sketch_agg(value, SKETCH_PRECISION).alias(name)
            for name, value in hashes.items()
        ),
    )
    total = block_stats.agg(
        lit(True).alias("is_total"),
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in metrics),
    )
    return union_all([block_stats, total]).withColumns(
        {name: hll_sketch_estimate(name) for name in metrics}
    )


def _flag_quality_issues(
    store: Store, taxonomy: Taxonomy, table_name: str
) -> DataFrame:
    """Return the key, a 128-bit fingerprint of all values, and data quality flags for each row of a product table."""
    is_labelled = table_name == taxonomy.labelled_table
    table = store.read(table_name)
    roles = LABELLED_ROLES if is_labelled else UNLABELLED_ROLES
    for desc_type in DESC_TYPES:
        require_columns(table, table_name, stored_columns(taxonomy, desc_type, roles))
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    values = [
        *(table[column] for column in table.columns),
        *(table[column].isNull() for column in table.columns),
    ]
    return table.select(
        lit(taxonomy.name).alias("taxonomy"),
        lit(table_name).alias("table_name"),
        "scan_cd",
        struct(
            xxhash64(*values).alias("low"), xxhash64(*reversed(values)).alias("high")
        ).alias("fingerprint"),
        (col(taxonomy.leaf).isNull() if is_labelled else lit(False)).alias(
            "n_null_leaf"
        ),
        col(taxonomy.block).isNull().alias("n_null_block"),
        (~has_letter("partial_desc")).alias("n_no_text"),
    )
