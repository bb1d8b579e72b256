"""Look up predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import (
    amendments,
    building_blocks,
    conditions,
    enforcement,
    estimates,
    feed_quality,
    learning,
    loading,
    management,
    raw_files,
    streams,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    raw_files,
    loading,
    feed_quality,
    amendments,
    building_blocks,
    enforcement,
    usage,
    conditions,
    management,
    estimates,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
