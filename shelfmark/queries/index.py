"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmark.queries import (
    approximate,
    assignment,
    catalogue,
    evaluation,
    learning,
    maintenance,
    runs,
    text,
)

QUERY_MODULES = (
    runs,
    text,
    assignment,
    evaluation,
    catalogue,
    maintenance,
    approximate,
    learning,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions, keyed by name. Each takes a SparkSession and the input folder."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
