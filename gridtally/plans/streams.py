"""Queries that replay a table through a streaming job, with restarts, and return its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.schema import FACTOR_ATTRIBUTES
from gridtally.sources import tables
from gridtally.storage import new_scratch_path
from gridtally.streaming import aggregates
from gridtally.streaming.consumption import MonthlyReportJob
from gridtally.streaming.feeds import Replay
from gridtally.streaming.job import StreamJob
from gridtally.streaming.load import ReadingLoadJob


def _run_replay(job_factory: Callable[..., StreamJob], *inputs: DataFrame) -> DataFrame:
    spark = inputs[0].sparkSession
    replay = Replay(spark)
    return replay.run(
        job_factory(*map(replay.stream, inputs), new_scratch_path(spark, "stream"))
    )


def stream_load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reading files as a stream and return the per-file ingestion log."""
    return _run_replay(ReadingLoadJob, tables.raw_files(spark, data_dir))


def stream_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the summary of published serials as file listing records arrive."""
    return _run_replay(aggregates.catalog_summary, tables.file_listing(spark, data_dir))


def stream_pair_daily_files(
    spark: SparkSession, data_dir: str, max_hours_apart: int = 24
) -> DataFrame:
    """Match reading files to loss-factor files as they arrive."""
    job_factory = partial(aggregates.daily_file_pairs, max_hours_apart=max_hours_apart)
    return _run_replay(job_factory, tables.file_listing(spark, data_dir))


def stream_month_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification for each scope once all files required for its report have arrived."""
    return _run_replay(aggregates.complete_months, tables.file_listing(spark, data_dir))


def stream_latest_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the latest loss factors as snapshots arrive."""
    return _run_replay(aggregates.latest_factors, tables.loss_factors(spark, data_dir))


def stream_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly report as readings and loss-factor snapshots arrive."""
    readings, factors = tables.read_readings_and_factors(spark, data_dir)
    return _run_replay(
        MonthlyReportJob,
        readings.drop("meter_name"),
        factors.drop(*FACTOR_ATTRIBUTES[1:]),
    )
