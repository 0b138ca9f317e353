"""Queries that expose intermediate report steps at row level, to trace how a value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from gridtally.functions import dates, energy, names
from gridtally.operators import catalog, consumption, readings
from gridtally.operators.consolidation import column_range
from gridtally.schema import HOURS, SCOPE_KEY
from gridtally.sources.tables import (
    file_listing,
    meter_readings,
    read_readings_and_factors,
)

_READING_KEY = [*SCOPE_KEY, "serial", "meter_code", "flow"]


def _read_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.get_usable_readings(meter_readings(spark, data_dir))


def _read_files_with_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    files = catalog.build_file_catalog(file_listing(spark, data_dir))
    return files.withColumn("stem", names.name_stem(col("file_name")))


def split_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file name on dots and its folder name on dashes."""
    return _read_files_with_stem(spark, data_dir).select(
        "path",
        "stem",
        "version",
        names.period_year().alias("period_year"),
        names.period_month().alias("period_month"),
    )


def split_family_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file stem into family and serial at the first digit."""
    return _read_files_with_stem(spark, data_dir).select(
        "path", "stem", "family", "serial"
    )


def serial_day_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month and day from each valid file's serial."""
    files = _read_files_with_stem(spark, data_dir).filter("is_valid")
    return files.select(
        "path",
        "serial",
        dates.serial_month().alias("month"),
        dates.serial_day().alias("day"),
    )


def parse_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid file's day-first date string and parsed date (null if unparseable)."""
    date_text = concat_ws(
        "-", dates.serial_day(), dates.serial_month(), names.period_year()
    )
    files = _read_files_with_stem(spark, data_dir).filter("is_valid")
    return files.select(
        "path",
        date_text.alias("date_text"),
        dates.parse_day_first(date_text).alias("reading_date"),
    )


def format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serial range and consolidated output name for each scope and family."""
    files = catalog.filter_valid_files(file_listing(spark, data_dir))
    return catalog.summarize_catalog(files).select(
        *SCOPE_KEY,
        "family",
        "serial_range",
        names.output_name(col("family")).alias("output_name")
    )


def stamp_reading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source file's date to each reading, or null if the serial is not a valid date."""
    dated_readings = meter_readings(spark, data_dir).withColumn(
        "reading_date", dates.reading_date()
    )
    return dated_readings.select(*_READING_KEY, "reading_date")


def normalize_meter_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's meter code with the normalized key used for joins and reporting."""
    return meter_readings(spark, data_dir).select(
        *_READING_KEY, energy.meter_id().alias("meter_id")
    )


def project_column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns from the first to the last hour for each usable reading."""
    usable_readings = _read_usable_readings(spark, data_dir)
    return usable_readings.select(
        *_READING_KEY, *column_range(usable_readings, HOURS[0], HOURS[-1])
    )


def sum_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the published hourly energy of each usable reading."""
    return _read_usable_readings(spark, data_dir).select(
        *_READING_KEY, energy.sum_hours().alias("energy_stn")
    )


def filter_non_embedded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-embedded readings, which make their meter eligible for a loss factor."""
    return (
        _read_usable_readings(spark, data_dir)
        .filter(energy.is_not_embedded())
        .select(*_READING_KEY)
    )


def eligible_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meters with at least one non-embedded reading."""
    return readings.get_eligible_meters(meter_readings(spark, data_dir))


def semi_join_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings of eligible meters, including embedded readings."""
    return readings.get_eligible_readings(meter_readings(spark, data_dir)).select(
        *_READING_KEY
    )


def join_loss_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each usable reading to its meter's loss factor, which is null if unmatched."""
    joined = consumption.with_factor(*read_readings_and_factors(spark, data_dir))
    return joined.select(*_READING_KEY, "factor", "spellings")


def divide_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable reading's published energy, divisor and adjusted energy."""
    return (
        consumption.with_divisor(*read_readings_and_factors(spark, data_dir))
        .select(*_READING_KEY, energy.sum_hours().alias("energy_stn"), "divisor")
        .withColumn("energy_or", energy.divide_by_factor("energy_stn", "divisor"))
    )
