"""Query registry for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routewarden.queries import (
    audits,
    integrity,
    learning,
    loading,
    maintenance,
    network,
    reporting,
    streams,
    volume,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    integrity,
    volume,
    reporting,
    audits,
    maintenance,
    streams,
    network,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
