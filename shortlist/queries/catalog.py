"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shortlist.queries import (
    drift,
    evaluation,
    exports,
    features,
    log,
    matching,
    scoring,
    streams,
    telemetry,
    training,
)

_QUERY_MODULES = (
    drift,
    evaluation,
    exports,
    features,
    log,
    matching,
    scoring,
    streams,
    telemetry,
    training,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
