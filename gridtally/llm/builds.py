"""Run a checkpointed corpus pipeline, so that a restart repeats only the interrupted stage."""

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gridtally import storage
from gridtally.llm import tables
from gridtally.runtime import create_local_df

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_ATTEMPT_PATTERN = re.compile(r"([0-9]{6})-(.+)")
_FUNNEL_SCHEMA = "stage string, documents_in long, documents_out long, folder string"


class CorpusBuild:
    """A resumable pipeline over the documents in `data_dir` that writes each stage to Parquet.

    Stage attempts are numbered sequentially, as in ``000003-near_dedup``, so output is never
    overwritten. An attempt is valid if it committed and started after the previous stage's valid
    attempt. To rerun a stage and everything downstream, delete its directory. Input changes are
    not detected and require a new `folder`. Concurrent runs are not supported.
    """

    def __init__(
        self, spark: SparkSession, stages: Sequence[Stage], data_dir: str, folder: str
    ):
        self.spark = spark
        self.stages = stages
        self.data_dir = data_dir
        self.folder = folder

    def finished(self) -> dict[str, str]:
        """Return the output directory of each completed stage, keyed by name in pipeline order."""
        stage_names = [name for name, _ in self.stages]
        output_paths = []
        for attempt in sorted(
            storage.iter_committed_folders_desc(self.spark, self.folder)
        ):
            match = _ATTEMPT_PATTERN.fullmatch(attempt)
            if match and match[2] in stage_names[: len(output_paths) + 1]:
                output_paths[stage_names.index(match[2]) :] = [
                    f"{self.folder}/{attempt}"
                ]
        return dict(zip(stage_names, output_paths))

    def run(self) -> DataFrame:
        """Run the pending stages and return the final stage's output.

        A stage's scratch tables are deleted as soon as its output is written.
        """
        for name, stage in self.stages[len(self.finished()) :]:
            with storage.scratch_space(self.spark):
                output_df = stage(self.spark, self._tables()[-1], self.data_dir)
                storage.write_folder(
                    output_df, f"{self.folder}/{self._next_attempt():06d}-{name}"
                )
        return self._tables()[-1]

    def funnel(self) -> DataFrame:
        """Return `documents_in`, `documents_out` and `folder` for each completed `stage`."""
        stage_paths = self.finished()
        counts = [df.count() for df in self._tables()]
        rows = list(zip(stage_paths, counts, counts[1:], stage_paths.values()))
        return create_local_df(self.spark, rows, StructType.fromDDL(_FUNNEL_SCHEMA))

    def dropped(self) -> DataFrame:
        """Return each dropped row's `doc_id` and the `stage` that dropped it. No text is read."""
        id_dfs = [df.select("doc_id") for df in self._tables()]
        dropped_dfs = (
            input_df.exceptAll(output_df).withColumn("stage", lit(name))
            for name, input_df, output_df in zip(self.finished(), id_dfs, id_dfs[1:])
        )
        return reduce(
            DataFrame.union,
            dropped_dfs,
            id_dfs[0].withColumn("stage", lit("")).limit(0),
        )

    def _tables(self) -> list[DataFrame]:
        """Return the input DataFrame, followed by the output of each completed stage."""
        output_dfs = map(
            self.spark.read.parquet, map(storage.literal, self.finished().values())
        )
        return [tables.read_documents(self.spark, self.data_dir), *output_dfs]

    def _next_attempt(self) -> int:
        names = storage.list_file_names(self.spark, self.folder, [""]).get("", ())
        matches = filter(None, map(_ATTEMPT_PATTERN.fullmatch, names))
        return max((int(match[1]) for match in matches), default=0) + 1
