"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridtally.plans import (
    catalog,
    estimates,
    factors,
    files,
    market,
    quality,
    reports,
    steps,
    streams,
)

_QUERY_MODULES = [
    files,
    reports,
    catalog,
    factors,
    quality,
    market,
    estimates,
    streams,
    steps,
]

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
