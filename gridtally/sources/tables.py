"""Readers for the Parquet input tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.schema import HOURS

HOUR_COLUMNS_DDL = ", ".join(f"{hour} double" for hour in HOURS)

SCHEMAS = {
    "meter_readings": (
        "agent string, period string, version string, serial string, meter_code string, "
        f"meter_name string, flow string, {HOUR_COLUMNS_DDL}, published_at timestamp_ntz"
    ),
    "loss_factors": (
        "agent string, period string, version string, serial string, meter_code string, "
        "loss_factor double, voltage_level string, importer string, exporter string, "
        "published_at timestamp_ntz"
    ),
    "raw_files": "path string, published_at timestamp_ntz, content binary",
    "file_listing": "path string, size_bytes bigint, published_at timestamp_ntz",
    "job_requests": (
        "request_id bigint, requested_at timestamp_ntz, agent string, period string, "
        "choice string, family string, version string"
    ),
}


def _read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the meter readings: one row per source record, typed but not cleaned."""
    return _read(spark, folder, "meter_readings")


def loss_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the loss factors: one row per source record, typed but not cleaned."""
    return _read(spark, folder, "loss_factors")


def read_readings_and_factors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the meter readings and loss factors, the inputs to the consumption reports."""
    return meter_readings(spark, folder), loss_factors(spark, folder)


def raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw files: one row per published file, with its full content."""
    return _read(spark, folder, "raw_files")


def file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the publication tree listing: one row per observation of a file, so paths may repeat."""
    return _read(spark, folder, "file_listing")


def job_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the job requests: one row per request, exactly as the user entered it."""
    return _read(spark, folder, "job_requests")
