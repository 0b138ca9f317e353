"""Partitioned Parquet tables that overwrite, list and read only the partitions a run covers."""

import copy
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from gridtally import storage
from gridtally.functions.names import quoted
from gridtally.operators.joins import attach
from gridtally.runtime import JOB_SETTINGS, default_settings, run_concurrently

# Partition by period and version first: most reads target one settlement across all companies.
SCOPE_PARTITION_COLUMNS = ("period", "version", "agent")

# Spark's partition directory naming: the characters it escapes and its null placeholder.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1F"#%'*/:=?\[\\\]^{\x7F]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_dir_name(column: str, value: str | None) -> str:
    escaped = _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
    )
    return f"{column}={escaped}"


def _normalize_partition_value(column: str) -> Column:
    # Spark reads an empty-string partition value back as null.
    return expr(f"coalesce({column}, '') AS {column}")


class PartitionedTable:
    """A plain Parquet table partitioned by the string columns in `partition_by`.

    A partition emptied by a run contains a single zero-row file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = SCOPE_PARTITION_COLUMNS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._folders: list[str] | None = None

    def exists(self) -> bool:
        """Return whether any row has ever been written."""
        return storage.exists(self.spark, f"{self.path}/{self.partition_by[0]}=*")

    def has(self, value: str) -> bool:
        """Return whether any row has ever been written with `value` in the first partition column."""
        partition_dir = _partition_dir_name(self.partition_by[0], value)
        return storage.exists(
            self.spark, storage.literal(f"{self.path}/{partition_dir}")
        )

    def within(self, keys_df: DataFrame) -> "PartitionedTable":
        """Return a view pruned to the partitions in `keys_df`. Reading it lists no other partitions."""
        pruned_table = copy.copy(self)
        values = (
            keys_df.select(*map(_normalize_partition_value, self.partition_by))
            .distinct()
            .collect()
        )
        pruned_table._folders = [
            "/".join(map(_partition_dir_name, self.partition_by, row)) for row in values
        ]
        return pruned_table

    def read(self) -> DataFrame:
        """Read the table. Returns an empty DataFrame before the first write."""
        if self._folders is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                f"{self.path}/{storage.literal(folder)}"
                for folder in self._file_names()
            ]
        if not paths:
            return self._no_rows()
        # Cap partition discovery parallelism, which defaults to one task per directory.
        num_tasks = str(2 * self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks
        }
        with default_settings(self.spark, JOB_SETTINGS | listing_conf):
            df = self.spark.read.load(paths, "parquet", self.schema, basePath=self.path)
        columns = [
            (
                _normalize_partition_value(name)
                if name in self.partition_by
                else quoted(name)
            )
            for name in self.schema.names
        ]
        return df.select(*columns)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns. Skewed partitions are split across tasks."""
        return df.hint("rebalance", *self.partition_by)

    def replace(
        self, df: DataFrame, covered: DataFrame | None = None, clustered: bool = False
    ) -> "PartitionedTable":
        """Overwrite the covered keys with `df`, without listing unaffected partitions.

        Args:
            df: the new rows, with at least the table's columns.
            covered: the keys the run processed, whether or not they produced rows. They consist
                of the partition columns and optional extra columns, such as a file's serial.
                Existing rows with other keys are preserved. Defaults to the partitions in `df`.
            clustered: whether `df` is already clustered by partition, so the shuffle can be skipped.

        Returns:
            The table pruned to the covered partitions, or the whole table if `covered` is omitted.
        """
        df = df.select(*map(quoted, self.schema.names))
        if covered is None or not self.exists():
            self._overwrite(df, clustered)
            return self

        if set(covered.columns) == set(self.partition_by):
            pruned_table = self.within(covered)
        else:
            covered = storage.materialize(covered.distinct(), "covered")
            pruned_table = self.within(covered)
            df = df.unionByName(
                attach(pruned_table.read(), covered, covered.columns, "left_anti")
            )
        files_before = pruned_table._file_names()
        self._overwrite(df, clustered)

        # Dynamic overwrite skips partitions with no new rows. Detect them by their unchanged files.
        empty_df = self._no_rows().drop(*self.partition_by)
        truncate_tasks = [
            partial(storage.write_folder, empty_df, f"{self.path}/{folder}")
            for folder, file_names in pruned_table._file_names().items()
            if file_names == files_before.get(folder)
            and storage.SUCCESS_MARKER not in file_names
        ]
        run_concurrently(self.spark, *truncate_tasks)
        return pruned_table

    def _file_names(self) -> dict[str, set[str]]:
        return storage.list_partition_files(self.spark, self.path, self._folders)

    def _no_rows(self) -> DataFrame:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*null_columns).limit(0)

    def _overwrite(self, df: DataFrame, clustered: bool) -> None:
        if not clustered:
            df = self.cluster(df)
        with default_settings(self.spark, JOB_SETTINGS):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*self.partition_by)
                .parquet(self.path)
            )
