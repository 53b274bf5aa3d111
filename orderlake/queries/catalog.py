"""Catalog of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderlake.queries import (
    bronze,
    changes,
    estimates,
    gold,
    models,
    quality,
    registry,
    scoring,
    silver,
    streams,
)

_QUERY_MODULES = (
    bronze,
    silver,
    gold,
    changes,
    quality,
    registry,
    scoring,
    models,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
