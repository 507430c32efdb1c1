"""Discover the predefined queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans import (
    charts,
    estimates,
    files,
    learning,
    prices,
    review,
    scoring,
    screening,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    files,
    scoring,
    screening,
    review,
    estimates,
    upkeep,
    prices,
    charts,
    streams,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
