"""Queries that check the data quality of readings and compare their versions."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import outages, quality, versions
from gridtally.schema import FINAL_VERSION, HOURS_PER_DAY, PRELIMINARY_VERSION
from gridtally.sources.tables import meter_readings, read_readings_and_factors


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings for the same meter and day."""
    return quality.find_duplicate_readings(meter_readings(spark, data_dir))


def counterparty_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which two companies received different energy values for the same meter."""
    return quality.find_counterparty_mismatches(meter_readings(spark, data_dir))


def meter_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters whose code has multiple spellings."""
    return quality.find_meter_code_variants(*read_readings_and_factors(spark, data_dir))


def reading_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month's hours that have a measured value, per meter."""
    return quality.compute_reading_completeness(meter_readings(spark, data_dir))


def daily_outliers(
    spark: SparkSession, data_dir: str, max_deviation: float = 0.5
) -> DataFrame:
    """Find days on which a meter's energy deviates too far from its baseline."""
    return quality.daily_outliers(meter_readings(spark, data_dir), max_deviation)


def missing_hour_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's outages (runs of consecutive missing hours)."""
    return outages.missing_hour_runs(meter_readings(spark, data_dir))


def stuck_meter_runs(
    spark: SparkSession, data_dir: str, min_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Find runs of at least `min_hours` hours in which a meter reports a constant value."""
    return outages.stuck_meter_runs(meter_readings(spark, data_dir), min_hours)


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hourly values from the same meter's readings in that month."""
    return outages.fill_missing_hours(meter_readings(spark, data_dir))


def version_differences(
    spark: SparkSession,
    data_dir: str,
    old: str = PRELIMINARY_VERSION,
    new: str = FINAL_VERSION,
) -> DataFrame:
    """Compare two versions of the monthly report and classify the cause of each difference."""
    return versions.version_differences(
        *read_readings_and_factors(spark, data_dir), old, new
    )


def revised_hours(
    spark: SparkSession,
    data_dir: str,
    old: str = PRELIMINARY_VERSION,
    new: str = FINAL_VERSION,
) -> DataFrame:
    """Find the hourly values that changed between two versions."""
    return versions.revised_hours(meter_readings(spark, data_dir), old, new)
