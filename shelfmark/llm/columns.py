"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Null input gives 0."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte hash of the text for use as a join or grouping key. Null is treated as an empty string."""
    return coalesce(unhex(substring(sha2(null_to_empty(text), 256), 1, 32)), lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def unused_name(purpose: str) -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"{purpose}_{uuid.uuid4().int}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_col = unused_name("fields")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_lookup_struct(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    lookup_key: Column,
    output_col: str,
) -> DataFrame:
    """Left join ``lookup_df`` on a null-safe key, adding the matching row (or null) as the struct ``output_col``.

    Input columns are preserved regardless of their names. The join uses its own partitioning, so adaptive query
    execution can split a skewed key, or broadcast a table that turns out to be small at runtime.
    """
    left_key = unused_name("key")
    right_key = unused_name("key")
    right_df = lookup_df.select(
        struct(lookup_key.alias("key")).alias(right_key), struct("*").alias(output_col)
    )
    left_df = df.withColumn(left_key, struct(key.alias("key")))
    return left_df.join(right_df, col(left_key) == col(right_key), "left").drop(
        left_key, right_key
    )
