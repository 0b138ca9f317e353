"""Skew-tolerant joins between a large table and a table derived from it."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from gridtally.functions import pushdown

# Maximum number of keys that `build_key_filter` broadcasts.
MAX_LISTED_KEYS = 100_000


def attach(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with one row per key.

    The join is null-safe. Adaptive query execution splits a skewed partition only if both sides
    come directly from a shuffle, which is not the case for a lookup just grouped by `keys`. Adding
    the hash of the keys to the join condition forces that shuffle, and makes the sorts cheaper.
    """
    lookup_aliases = {key: f"lookup_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in lookup_aliases.items()
    ]
    hash_condition = xxhash64(*keys) == xxhash64(*lookup_aliases.values())
    joined = rows.join(
        lookup.withColumnsRenamed(lookup_aliases),
        [hash_condition, *key_conditions],
        how,
    )
    return joined.drop(*lookup_aliases.values())


def build_key_filter(
    keys_df: DataFrame, max_listed_keys: int = MAX_LISTED_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a DataFrame to the keys in `keys_df`. Null keys never match.

    Predicates on the key columns, and on a `path` column that encodes them, are pushed down so
    scans can skip folders and row groups. The rows are then matched with a broadcast semi-join for
    up to `max_listed_keys` keys, and with a shuffle semi-join for more.
    """
    keys = keys_df.columns
    keys_df = keys_df.dropna().distinct()
    collected_keys = keys_df.limit(max_listed_keys + 1).toArrow()
    if collected_keys.num_rows > max_listed_keys:
        bounds = keys_df.agg(*(struct(F.min(key), F.max(key)) for key in keys)).first()
        range_filters = (
            col(key).between(*key_bounds) for key, key_bounds in zip(keys, bounds)
        )
        in_range = reduce(operator.and_, range_filters)
        return lambda rows: attach(rows.filter(in_range), keys_df, keys, "left_semi")

    value_filters = [
        pushdown.build_value_filter(key, collected_keys[key].unique().to_pylist())
        for key in keys
    ]
    broadcast_keys = broadcast(
        keys_df.sparkSession.createDataFrame(collected_keys, keys_df.schema)
    )

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        path_filters = (
            [pushdown.build_folder_filter(collected_keys.to_pylist())]
            if "path" in rows.columns
            else []
        )
        candidates = rows.filter(reduce(operator.and_, path_filters + value_filters))
        return candidates.join(broadcast_keys, keys, "left_semi").select(rows["*"])

    return filter_by_keys
