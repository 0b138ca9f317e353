"""Find duplicate keys in a table where nearly every key is unique.

Aggregation barely reduces such a table, so each task holds about one group per input row. Spark
sizes partitions by compressed bytes, a poor proxy for that, so this module sizes them by row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

ROWS_PER_TASK = 250_000


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the row count. Counting unfiltered Parquet reads only footers."""
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, -(-df.count() // ROWS_PER_TASK))


def find_duplicate_key_rows(
    rows: DataFrame, key: list[str], num_partitions: int
) -> DataFrame:
    """Return the distinct rows of each duplicated key, with their occurrence count in `copies`.

    The result is partitioned by `key` into `num_partitions` partitions, so grouping by `key` needs
    no further shuffle.
    """
    return (
        # Salt with the input partition ID and pre-aggregate to avoid skew from heavily duplicated rows.
        rows.withColumn("split", spark_partition_id())
        .repartition(num_partitions, *key, "split")
        .groupBy(*rows.columns, "split")
        .agg(count("*").alias("copies"))
        .repartition(num_partitions, *key)
        .withColumn("key_rows", F.sum("copies").over(Window.partitionBy(*key)))
        .filter("key_rows > 1")
        .groupBy(*rows.columns)
        .agg(F.sum("copies").alias("copies"))
    )
