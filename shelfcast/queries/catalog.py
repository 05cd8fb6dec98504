"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    diagnostics,
    exchange,
    features,
    incremental,
    models,
    preparation,
    profiles,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    preparation,
    exchange,
    features,
    profiles,
    diagnostics,
    models,
    incremental,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
