"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from thermatlas.queries import (
    acquisition,
    archives,
    climate,
    estimates,
    maps,
    neighbours,
    quality,
    readings,
    series,
    streams,
    warehouse,
    weather,
)

_QUERY_MODULES = (
    acquisition,
    archives,
    readings,
    series,
    maps,
    neighbours,
    quality,
    weather,
    climate,
    estimates,
    warehouse,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
