"""Filter a job's input by company, month, version or file family."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from gridtally.functions import pushdown


class NoFilesError(ValueError):
    """Raised when a selected company, month, version or family has no files."""


@dataclass(frozen=True)
class Selection:
    """Exact-match, case-sensitive filters. ``None`` leaves a column unfiltered."""

    agents: Sequence[str] | None = None
    periods: Sequence[str] | None = None
    versions: Sequence[str] | None = None
    families: Sequence[str] | None = None

    def __post_init__(self) -> None:
        for column, values in self.wanted().items():
            if isinstance(values, str):
                raise TypeError(
                    f"Select each {column} in a list, such as [{values!r}]."
                )

    def wanted(self) -> dict[str, Sequence[str]]:
        """Return the selected values for each filtered column."""
        filters = {
            "agent": self.agents,
            "period": self.periods,
            "version": self.versions,
            "family": self.families,
        }
        return {
            column: values for column, values in filters.items() if values is not None
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter the DataFrame to the rows that match this selection."""
        for column, values in self.wanted().items():
            df = df.filter(col(column).isin(list(values)))
        if "path" in df.columns:
            # Repeat the filters above as predicates that can be pushed down to the Parquet scan.
            path_filters = {
                name: allowed
                for name, allowed in self.wanted().items()
                if name != "version"
            }
            keys = (
                dict(zip(path_filters, values))
                for values in product(*path_filters.values())
            )
            df = df.filter(pushdown.build_folder_filter(keys))
            if self.versions is not None:
                df = df.filter(pushdown.build_version_filter(self.versions))
        return df

    def require(self, files: DataFrame) -> None:
        """Raise `NoFilesError` if any selected value is missing from the filtered files."""
        filters = self.wanted()
        if not filters:
            return
        # Safe to collect: each set is bounded by the number of selected values.
        found = (
            self.apply(files)
            .agg(*(collect_set(name).alias(name) for name in filters))
            .first()
        )
        missing = [
            f"{column} {value!r}"
            for column, values in filters.items()
            for value in values
            if value not in found[column]
        ]
        if missing:
            raise NoFilesError(f"The selection has no file of {', '.join(missing)}.")


SELECT_ALL = Selection()
