"""Parquet tables that support atomic upserts by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from gridtally import storage
from gridtally.operators.joins import build_key_filter

_DELTA = "changes"
_SNAPSHOT = "whole"


class KeyedTable:
    """A merge-on-read table of the latest row per key, with one Parquet folder per upsert.

    An upsert writes only a delta, so its cost does not grow with the table. It becomes visible
    once Spark commits its folder, so an interrupted write leaves either the old or the new state.
    After `compact_after` upserts, the next one compacts the table into a full snapshot, and
    earlier folders are no longer read. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: list[str],
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key
        self.compact_after = compact_after

    def next_number(self) -> int:
        """Return the number following the last committed upsert, or 0 if there is none."""
        return (
            max((upsert_no for upsert_no, _ in self._current_folders()), default=-1) + 1
        )

    def upsert(self, df: DataFrame, upsert_no: int) -> None:
        """Upsert rows, which must be unique by key. Reusing `upsert_no` overwrites that upsert."""
        df = df.select(
            *self.schema.names, lit(upsert_no).cast("bigint").alias("upsert_no")
        )
        previous_folders = self._current_folders(before=upsert_no)
        kind = _DELTA
        if len(previous_folders) >= self.compact_after:
            df = self._latest(df.unionByName(self._scan(previous_folders)))
            kind = _SNAPSHOT
        # Sort by key so that reads filtered by key can skip row groups.
        storage.write_folder(
            df.sortWithinPartitions(*self.key), self._folder(upsert_no, kind)
        )

    def read(
        self,
        before: int | None = None,
        within: DataFrame | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Return the latest row for each key.

        Args:
            before: read the table as it was before the upsert with this number.
            within: read only rows that match this DataFrame on a subset of the key columns.
            numbered: include `upsert_no`, the number of the upsert that last wrote each row.
        """
        folders = self._current_folders(before)
        df = self._scan(folders)
        if folders and within is not None:
            df = df.transform(build_key_filter(within))
        if len(folders) > 1:
            df = self._latest(df)
        return df if numbered else df.drop("upsert_no")

    def changes(self) -> DataFrame:
        """Return current rows and uncompacted superseded rows with `upsert_no`. Needs no shuffle."""
        return self._scan(self._current_folders())

    def written_by(self, upsert_no: int) -> DataFrame:
        """Return the rows written by the given committed upsert."""
        folders = self._current_folders(before=upsert_no + 1)[-1:]
        return (
            self._scan(folders).filter(col("upsert_no") == upsert_no).drop("upsert_no")
        )

    def _folder(self, upsert_no: int, kind: str) -> str:
        return f"{self.path}/{upsert_no:010d}-{kind}"

    def _current_folders(self, before: int | None = None) -> list[tuple[int, str]]:
        """List committed upserts in ascending order, starting from the latest snapshot."""
        folders = []
        for name in storage.iter_committed_folders_desc(self.spark, self.path):
            upsert_no, kind = name.split("-")
            if before is None or int(upsert_no) < before:
                folders.append((int(upsert_no), kind))
                if kind == _SNAPSHOT:
                    break
        return folders[::-1]

    def _scan(self, folders: list[tuple[int, str]]) -> DataFrame:
        schema = StructType([*self.schema, StructField("upsert_no", LongType())])
        return self.spark.read.schema(schema).parquet(
            *(self._folder(*folder) for folder in folders)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.key]
        return (
            df.groupBy(*self.key)
            .agg(
                *(max_by(name, "upsert_no").alias(name) for name in value_columns),
                F.max("upsert_no").alias("upsert_no"),
            )
            .select(*self.schema.names, "upsert_no")
        )
