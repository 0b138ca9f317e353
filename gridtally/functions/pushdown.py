"""Predicates that can be pushed down to a Parquet scan and match a superset of the target rows.

The number of terms is bounded: for large value sets, adjacent values are merged into ranges.
"""

import operator
import os
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import dropwhile, takewhile

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from gridtally.schema import PUBLICATION_SUBPATH

_MAX_TERMS = 50
_MAX_LISTED_VALUES = 1_000
# The columns that make up a path prefix, each mapped to the delimiter that follows it.
_PATH_DELIMITERS = {"agent": f"/{PUBLICATION_SUBPATH}/", "period": "/", "family": ""}


def _any_of(predicates: Iterable[Column]) -> Column:
    return reduce(operator.or_, predicates, lit(False))


def _chunk_sorted_values(values: Iterable) -> list[list]:
    sorted_values = sorted(set(values))
    chunk_size = max(-(-len(sorted_values) // _MAX_TERMS), 1)
    return [
        sorted_values[start : start + chunk_size]
        for start in range(0, len(sorted_values), chunk_size)
    ]


def build_value_filter(column: str, values: list) -> Column:
    """Build a filter matching at least the rows where `column` is in the distinct `values`."""
    if len(values) <= _MAX_LISTED_VALUES:
        return col(column).isin(values)
    return _any_of(
        col(column).between(chunk[0], chunk[-1])
        for chunk in _chunk_sorted_values(values)
    )


def _build_path_fragment(key: Mapping[str, str]) -> str:
    """Build a path fragment from the first contiguous run of path columns present in `key`."""
    columns = takewhile(
        key.__contains__, dropwhile(lambda name: name not in key, _PATH_DELIMITERS)
    )
    return "".join(key[name] + _PATH_DELIMITERS[name] for name in columns)


def _common_prefixes(strings: Iterable[str]) -> list[str]:
    return [os.path.commonprefix(chunk) for chunk in _chunk_sorted_values(strings)]


def build_folder_filter(keys: Iterable[Mapping[str, str]]) -> Column:
    """Build a filter matching at least the paths with a key's agent, period and family, if set."""
    keys, path = list(keys), col("path")
    fragments = _common_prefixes(map(_build_path_fragment, keys))
    if "" in fragments:
        return lit(True)
    if keys and "agent" not in keys[0]:
        return _any_of(path.contains(f"/{fragment}") for fragment in fragments)
    return _any_of(path.startswith(fragment) for fragment in fragments)


def build_version_filter(versions: Iterable[str]) -> Column:
    """Build a filter matching at least the rows whose `path` ends in one of the versions."""
    reversed_suffixes = _common_prefixes(f".{version}"[::-1] for version in versions)
    return _any_of(col("path").endswith(suffix[::-1]) for suffix in reversed_suffixes)
