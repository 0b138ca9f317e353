"""Streaming min, max and count aggregations per key, which are independent of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, collect_set, expr, size

from gridtally.functions import names
from gridtally.operators import factors, publication
from gridtally.operators.catalog import filter_valid_files
from gridtally.schema import SCOPE_KEY, METER_CODE_KEY
from gridtally.sinks.keyed import KeyedTable
from gridtally.streaming.job import AggregateUpsertJob

_FAMILY_KEY = [*SCOPE_KEY, "family"]
# A block groups a family's serials that differ only in their last two characters, usually the day.
# Period comes first so that reads filtered by month can skip other months' row groups.
_BLOCK_KEY = ["period", "agent", "version", "family", "block"]


def _aggregate_serial_blocks(sightings: DataFrame) -> DataFrame:
    """Compute the min and max serial, file count and latest publication time per block.

    A serial identifies one path within a scope and family, so collecting serials into a set
    deduplicates repeated listing entries. Each block's set stays small regardless of family size.
    """
    serials = collect_set("serial")
    return (
        filter_valid_files(sightings)
        .withColumn("block", expr("left(serial, length(serial) - 2)"))
        .groupBy(*_BLOCK_KEY)
        .agg(
            array_min(serials).alias("first_serial"),
            array_max(serials).alias("last_serial"),
            size(serials).alias("files"),
            F.max("published_at").alias("last_published_at"),
        )
    )


def _summarize_families(blocks_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up blocks by scope and family, including any additional aggregates in `extra_aggs`."""
    return blocks_df.groupBy(*_FAMILY_KEY).agg(
        names.serial_range(F.min("first_serial"), F.max("last_serial")).alias(
            "serial_range"
        ),
        F.sum("files").alias("files"),
        F.max("last_published_at").alias("last_published_at"),
        *extra_aggs,
    )


class _CatalogSummaryJob(AggregateUpsertJob):
    """Upserts the blocks changed by each micro-batch, then the summaries of their families."""

    def __init__(self, blocks_df: DataFrame, folder: str) -> None:
        super().__init__(_summarize_families(blocks_df), _FAMILY_KEY, folder)
        # Spark cannot chain aggregations in update mode, so stream only the block-level one.
        self.stream = blocks_df
        self.blocks = KeyedTable(
            self.spark, f"{folder}/blocks", blocks_df.schema, _BLOCK_KEY
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.blocks.upsert(batch_df, batch_id)
        periods_df = self.blocks.written_by(batch_id).select("period")
        blocks_df = self.blocks.read(within=periods_df, numbered=True)
        summary_df = _summarize_families(
            blocks_df, (F.max("upsert_no") == batch_id).alias("changed")
        )
        super().store_batch(summary_df.filter("changed"), batch_id)


def catalog_summary(sightings: DataFrame, folder: str) -> AggregateUpsertJob:
    """Build a job tracking serial range, file count and latest publication per scope and family."""
    return _CatalogSummaryJob(_aggregate_serial_blocks(sightings), folder)


def daily_file_pairs(
    sightings: DataFrame, folder: str, max_hours_apart: int = 24
) -> AggregateUpsertJob:
    """Build a job that pairs each day's reading and factor files, updating the row as each arrives."""
    pairs_df = publication.pair_daily_files(
        filter_valid_files(sightings), max_hours_apart
    )
    return AggregateUpsertJob(pairs_df, [*SCOPE_KEY, "serial"], folder)


def complete_months(sightings: DataFrame, folder: str) -> AggregateUpsertJob:
    """Build a job that upserts one row per scope once all the files for its report have arrived."""
    return AggregateUpsertJob(
        publication.find_complete_months(filter_valid_files(sightings)),
        SCOPE_KEY,
        folder,
    )


def latest_factors(factor_rows: DataFrame, folder: str) -> AggregateUpsertJob:
    """Build a job that keeps the row with the highest serial for each meter code.

    An older snapshot that arrives late does not overwrite it.
    """
    return AggregateUpsertJob(
        factors.latest_factors(factor_rows), METER_CODE_KEY, folder
    )
