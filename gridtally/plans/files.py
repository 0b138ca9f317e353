"""Queries that load, consolidate and profile the contents of published files."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.jobs import audit, consolidate, delivery, load, reports, requests
from gridtally.jobs.warehouse import Warehouse
from gridtally.operators import consolidation, consumption, profiling
from gridtally.schema import (
    FACTOR_HEADERS,
    FACTORS_FAMILY,
    FINAL_VERSION,
    PRELIMINARY_VERSION,
    READING_HEADERS,
    READINGS_FAMILY,
    SCOPE_KEY,
    TRADE_HEADERS,
    TRADES_FAMILY,
)
from gridtally.selection import SELECT_ALL, Selection
from gridtally.sources import delimited, tables
from gridtally.sources.publications import PublicationTables
from gridtally.storage import new_scratch_path


def _read_published_files(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    return PublicationTables(spark, data_dir).files(selection)


def consumption_report(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Write the daily and monthly reports and return their union, labeled by `report`."""
    files = _read_published_files(spark, data_dir, selection)
    return consumption.union_reports(
        *reports.report_from_files(files, Warehouse.temporary(spark))
    )


def report_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports and reconcile reading record counts and energy totals per scope."""
    files = _read_published_files(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    reports.report_from_files(files, warehouse)
    return audit.audit_reports(files, warehouse)


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the valid requests in the queue and log the outcome of every request."""
    queue = tables.job_requests(spark, data_dir)
    return requests.run_requests(
        queue, _read_published_files(spark, data_dir), Warehouse.temporary(spark)
    )


def deliver_requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the output files for each valid request and read their lines back."""
    queue = tables.job_requests(spark, data_dir)
    files = _read_published_files(spark, data_dir)
    output_dir = new_scratch_path(spark, "delivery")
    delivered = delivery.deliver_requests(
        queue, files, Warehouse.temporary(spark), output_dir
    )
    return delivery.read_delivered_files(delivered, output_dir)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all reading files into one typed table with reading dates."""
    readings = load.load_readings(
        _read_published_files(spark, data_dir), Warehouse.temporary(spark)
    )
    return readings.drop("published_at")


def load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all loss-factor files into one typed table."""
    factors = load.load_factors(
        _read_published_files(spark, data_dir), Warehouse.temporary(spark)
    )
    return factors.drop("published_at")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected during loading and return their reason and raw text."""
    rejected = load.quarantine_records(
        _read_published_files(spark, data_dir), Warehouse.temporary(spark)
    )
    return rejected.select("path", "row_in_file", "family", "reason", "record_text")


def consolidate_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the bilateral trade files and return the table with normalized column names."""
    warehouse = Warehouse.temporary(spark)
    files = _read_published_files(spark, data_dir)
    consolidate.consolidate_family(files, TRADES_FAMILY, warehouse, strict=False)
    return consolidate.read_family(warehouse, TRADES_FAMILY, TRADE_HEADERS)


def sink_consolidated(
    spark: SparkSession, data_dir: str, family: str = FACTORS_FAMILY
) -> DataFrame:
    """Consolidate one family into a table, using the source headers as column names."""
    files = _read_published_files(spark, data_dir)
    return consolidate.consolidate_family(
        files, family, Warehouse.temporary(spark), strict=False
    )


def consolidate_typed(
    spark: SparkSession, data_dir: str, family: str = TRADES_FAMILY
) -> DataFrame:
    """Consolidate one family into a table, casting each column to the narrowest type that fits."""
    files = _read_published_files(spark, data_dir, Selection(families=[family]))
    warehouse = Warehouse.temporary(spark)
    consolidate.consolidate_family(files, family, warehouse, strict=False)
    return consolidate.store_typed(family, files, warehouse).read()


def consolidate_all_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per family and return a summary of each column in each scope."""
    warehouse = Warehouse.temporary(spark)
    consolidate.consolidate(_read_published_files(spark, data_dir), warehouse)
    return consolidate.column_accounts(warehouse)


def union_by_name(
    spark: SparkSession, data_dir: str, family: str = READINGS_FAMILY
) -> DataFrame:
    """Union one family's records by header name, flagging overlong records."""
    return consolidation.stack_family(_read_published_files(spark, data_dir), family)


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all valid files into cells."""
    records = delimited.parse_records(_read_published_files(spark, data_dir))
    return records.select("path", "row_in_file", "cells", "overlong")


def row_in_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw text and its row number within the file."""
    records = delimited.parse_records(_read_published_files(spark, data_dir))
    return records.select("path", "row_in_file", "record_text")


def scan_family(
    spark: SparkSession, data_dir: str, version: str = FINAL_VERSION
) -> DataFrame:
    """Parse one version's readings as strings using each file's header, flagging overlong rows."""
    files = _read_published_files(
        spark, data_dir, Selection(families=[READINGS_FAMILY], versions=[version])
    )
    records = delimited.parse_records(files, READING_HEADERS)
    return records.select(
        *SCOPE_KEY,
        "serial",
        "row_in_file",
        *delimited.mask_ambiguous_columns(READING_HEADERS)
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five relevant loss-factor columns as strings, flagging overlong rows."""
    files = _read_published_files(spark, data_dir, Selection(families=[FACTORS_FAMILY]))
    records = delimited.parse_records(files, FACTOR_HEADERS)
    return records.select(
        *SCOPE_KEY,
        "serial",
        "row_in_file",
        *delimited.mask_ambiguous_columns(FACTOR_HEADERS)
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each family's header layouts with its most common one."""
    return profiling.header_drift(_read_published_files(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each family."""
    return profiling.infer_column_types(_read_published_files(spark, data_dir))


def file_version_diff(
    spark: SparkSession,
    data_dir: str,
    old: str = PRELIMINARY_VERSION,
    new: str = FINAL_VERSION,
) -> DataFrame:
    """Count the records in each file that changed between two versions."""
    files = _read_published_files(spark, data_dir, Selection(versions=[old, new]))
    return profiling.file_version_diff(files, old, new)
