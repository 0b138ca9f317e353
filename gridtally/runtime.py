"""Helpers for running Spark actions: sessions, temporary settings, caching and concurrency."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8

# Exceptions raised by a Spark action when its job fails.
JOB_ERRORS = (PySparkException, Py4JJavaError)

JOB_SETTINGS = {
    # Opening a file has a fixed overhead regardless of size, so a write to many small partitions
    # must not be coalesced into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Listing a few hundred directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The JVM does not JIT-compile larger methods, which mapping a wide file's cells to columns
    # would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Without this, adaptive execution would not split the skewed partitions of a cached plan.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def build_session(app_name: str = "gridtally") -> SparkSession:
    """Get or create a session. Master, memory and similar settings come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def summarize_error(error: Exception) -> str:
    """Return the first line of a failed job's error message."""
    return str(getattr(error, "java_exception", error)).strip().partition("\n")[0]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, without overriding any already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block and unpersist it on exit."""
    with default_settings(rows.sparkSession, JOB_SETTINGS | _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark writes concurrently, so straggler tasks don't leave the cluster idle.

    Returns the results in submission order. The first failure is raised after all actions finish.
    """
    # Apply the settings around the whole pool so the first action to finish doesn't unset them
    # while others are still running.
    with default_settings(spark, JOB_SETTINGS), ThreadPoolExecutor(
        MAX_CONCURRENT_ACTIONS
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
