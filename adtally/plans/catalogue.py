"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adtally.plans import (
    audience,
    batches,
    journeys,
    models,
    quality,
    reports,
    stores,
    streams,
    traffic,
)

type Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    traffic,
    reports,
    stores,
    batches,
    quality,
    streams,
    audience,
    journeys,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
