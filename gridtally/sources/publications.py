"""Two interchangeable sources of published files that expose the same columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.catalog import filter_valid_files
from gridtally.selection import SELECT_ALL, Selection
from gridtally.sources import tables, tree


@dataclass(frozen=True)
class PublicationTree:
    """Files under ``<root>/<agent>/SIC/COMERCIA/<period>/``."""

    spark: SparkSession
    root: str
    part_bytes: int = tree.PART_BYTES

    def names(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """List the valid, selected files, skipping the directories of other companies and months."""
        return filter_valid_files(
            tree.list_tree(self.spark, self.root, selection), selection
        )

    def files(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the valid, selected files with their content, which is read lazily."""
        return tree.with_content(self.names(selection), self.root, self.part_bytes)


@dataclass(frozen=True)
class PublicationTables:
    """A source backed by the `file_listing` and `raw_files` tables of a data directory."""

    spark: SparkSession
    folder: str

    def names(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the listing entries for the valid, selected files."""
        return filter_valid_files(
            tables.file_listing(self.spark, self.folder), selection
        )

    def files(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the valid, selected files with their content."""
        return filter_valid_files(tables.raw_files(self.spark, self.folder), selection)
