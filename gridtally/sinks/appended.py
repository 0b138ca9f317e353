"""Append-only Parquet tables written in numbered batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtally import storage


class AppendOnlyTable:
    """A table with one Parquet folder per batch. Reusing a batch ID overwrites that batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the DataFrame as batch `batch_id`."""
        storage.write_folder(
            df.select(*self.schema.names), f"{self.path}/{batch_id:010d}"
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        batches = storage.list_committed_folders(self.spark, self.path)
        batch_paths = (f"{self.path}/{batch}" for batch in batches)
        return self.spark.read.schema(self.schema).parquet(*batch_paths)
