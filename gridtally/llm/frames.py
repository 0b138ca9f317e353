"""Shared column expressions and helpers for joining operator decisions back to documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from gridtally.storage import materialize

# Session config key for the maximum number of decisions to broadcast (a few numeric values each).
MAX_BROADCAST_ROWS_KEY = "spark.gridtally.maxBroadcastDecisions"
_DEFAULT_BROADCAST_ROWS = 1_000_000
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    A task holds several copies of each batch, all off-heap. The setting cannot be restored
    afterwards because Spark reads it lazily, when the DataFrame is evaluated.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text` column."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_key(column: str = "text") -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty(column))


def join_decisions(
    df: DataFrame,
    decisions_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str,
    weight: Column | None = None,
) -> DataFrame:
    """Join a wide DataFrame to a narrow table of decisions using null-safe equality.

    `join_keys` maps column names in `decisions_df` to expressions over `df`. The decisions are
    materialized and counted first. A small table is broadcast to avoid shuffling the text; a larger
    one uses a shuffle join, where adaptive query execution can split skewed partitions. If a row
    holds a list of decisions, `weight` gives its count toward the broadcast threshold.
    """
    key_aliases = {name: f"_decided_{name}" for name in join_keys}
    decisions_df = materialize(
        decisions_df.withColumnsRenamed(key_aliases), "decisions"
    )
    broadcast_threshold = int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_KEY, str(_DEFAULT_BROADCAST_ROWS))
    )
    n_decisions = (
        decisions_df.count()
        if weight is None
        else decisions_df.agg(F.sum(weight)).first()[0]
    )
    if (n_decisions or 0) <= broadcast_threshold:
        decisions_df = broadcast(decisions_df)
    join_conditions = [
        expr.eqNullSafe(decisions_df[key_aliases[name]])
        for name, expr in join_keys.items()
    ]
    return df.join(decisions_df, join_conditions, how)


def _row_join_keys() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_key": text_key()}


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` appears in `ids_df`."""
    return join_decisions(
        docs, ids_df.select("doc_id"), {"doc_id": col("doc_id")}, "left_semi"
    )


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents that match `keys_df` on `doc_id` and `text_key`."""
    return join_decisions(
        docs, keys_df.select(*_row_join_keys()), _row_join_keys(), "left_semi"
    )


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents that do not match `keys_df` on `doc_id` and `text_key`."""
    return join_decisions(
        docs, keys_df.select(*_row_join_keys()), _row_join_keys(), "left_anti"
    )
