"""Incrementally ingest meter reading files as they are published."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, when

from gridtally.functions import energy
from gridtally.operators import loading
from gridtally.operators.catalog import filter_valid_files
from gridtally.runtime import cached, run_concurrently
from gridtally.schema import READINGS_FAMILY, SCOPE_KEY
from gridtally.selection import Selection
from gridtally.sinks.appended import AppendOnlyTable
from gridtally.sinks.keyed import KeyedTable
from gridtally.streaming.job import StreamJob

_FILE_KEY = [*SCOPE_KEY, "serial"]


def _build_ledger_entries(validated_df: DataFrame) -> DataFrame:
    is_accepted = col("row_in_file").isNotNull() & col("reason").isNull()
    return validated_df.groupBy(*_FILE_KEY).agg(
        count_if(is_accepted).alias("accepted"),
        count("record_text").alias("rejected"),
        F.sum(when(is_accepted, energy.sum_hours()).otherwise(0.0)).alias("energy_stn"),
    )


class ReadingLoadJob(StreamJob):
    """Appends each reading file's records exactly once and tracks per-file totals in a ledger.

    `files` is a streaming DataFrame of file paths and contents. A republished path is recorded in
    `skipped` and not reloaded. To apply such corrections, use `CorrectedReports` instead.
    """

    def __init__(self, files: DataFrame, output_dir: str) -> None:
        super().__init__(
            filter_valid_files(files, Selection(families=[READINGS_FAMILY])), output_dir
        )
        validated_df = loading.check_readings(self.stream)
        self.readings = AppendOnlyTable(
            self.spark, f"{output_dir}/readings", loading.accepted(validated_df).schema
        )
        self.quarantine = AppendOnlyTable(
            self.spark,
            f"{output_dir}/quarantine",
            loading.rejected(validated_df).schema,
        )
        ledger_schema = _build_ledger_entries(validated_df).schema
        self.ledger = KeyedTable(
            self.spark, f"{output_dir}/ledger", ledger_schema, _FILE_KEY
        )
        self.skipped = AppendOnlyTable(
            self.spark,
            f"{output_dir}/skipped",
            self.stream.select("path", "published_at").schema,
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        row_num = row_number().over(
            Window.partitionBy("path").orderBy("published_at", "content")
        )
        ledger_df = self.ledger.read(
            before=batch_id, within=batch_df.select(*SCOPE_KEY)
        )
        incoming_df = (
            batch_df.withColumn("turn", row_num)
            .join(ledger_df.select(*_FILE_KEY, "accepted"), _FILE_KEY, "left")
            .withColumn("is_new", (col("turn") == 1) & col("accepted").isNull())
        )
        new_files_df = incoming_df.filter("is_new").select(*batch_df.columns)
        with cached(
            loading.check_readings(new_files_df, keep_empty_files=True)
        ) as validated_df:
            records_df = validated_df.filter("row_in_file IS NOT NULL")
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.readings.append(loading.accepted(records_df), batch_id),
                lambda: self.quarantine.append(loading.rejected(records_df), batch_id),
                lambda: self.skipped.append(incoming_df.filter("NOT is_new"), batch_id),
            )
            # Update the ledger last so it never lists a file whose records have not been written.
            self.ledger.upsert(_build_ledger_entries(validated_df), batch_id)

    def read(self) -> DataFrame:
        return self.ledger.read()
