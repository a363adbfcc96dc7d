"""Look up queries by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from waymark.queries import (
    dictionary,
    labels,
    lineage,
    loads,
    matching,
    publishing,
    quality,
    spatial,
    territory,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    labels,
    dictionary,
    quality,
    matching,
    territory,
    lineage,
    spatial,
    loads,
    publishing,
)


def all_queries(modules: Sequence[ModuleType] = MODULES) -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
