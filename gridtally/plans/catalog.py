"""Queries on published files and job requests, based on metadata parsed from file names."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import catalog, publication, requests
from gridtally.operators.joins import build_key_filter
from gridtally.schema import FILE_KEY, FINAL_VERSION, FOLDER_KEY, READINGS_FAMILY
from gridtally.selection import SELECT_ALL, Selection
from gridtally.sources import tables
from gridtally.sources.publications import PublicationTables


def _read_file_names(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    return PublicationTables(spark, data_dir).names(selection)


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest publication of each file in every month folder."""
    return catalog.list_files(tables.file_listing(spark, data_dir))


def list_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month folders of each company."""
    return catalog.list_periods(tables.file_listing(spark, data_dir))


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every listed path and flag the invalid file names that jobs must skip."""
    return catalog.build_file_catalog(tables.file_listing(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in month folders referenced by at least one job request."""
    filter_requested = build_key_filter(
        tables.job_requests(spark, data_dir).select(*FOLDER_KEY)
    )
    return (
        filter_requested(_read_file_names(spark, data_dir))
        .select("path", *FILE_KEY)
        .distinct()
    )


def filter_family(
    spark: SparkSession, data_dir: str, family: str = READINGS_FAMILY
) -> DataFrame:
    """Return the files of the given family."""
    return (
        _read_file_names(spark, data_dir, Selection(families=[family]))
        .select("path", *FILE_KEY)
        .distinct()
    )


def filter_family_version(
    spark: SparkSession,
    data_dir: str,
    family: str = READINGS_FAMILY,
    version: str = FINAL_VERSION,
) -> DataFrame:
    """Return the files of the given family and version."""
    selection = Selection(families=[family], versions=[version])
    return (
        _read_file_names(spark, data_dir, selection)
        .select("path", *FILE_KEY)
        .distinct()
    )


def distinct_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct file families in each month folder."""
    return catalog.list_families(_read_file_names(spark, data_dir))


def distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct versions per month folder and family, one per row."""
    return catalog.list_versions(_read_file_names(spark, data_dir))


def family_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the available versions per month folder and family."""
    return catalog.collect_family_versions(_read_file_names(spark, data_dir))


def serial_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last serial per scope and family."""
    return catalog.compute_serial_bounds(_read_file_names(spark, data_dir))


def catalog_summary(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Summarize the range of published serials per scope and family."""
    return catalog.summarize_catalog(_read_file_names(spark, data_dir, selection))


def serial_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing days in each sequence of daily files."""
    return publication.serial_gaps(_read_file_names(spark, data_dir))


def scope_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scope is ready for the consumption report and, if not, what it lacks."""
    return publication.check_scope_readiness(_read_file_names(spark, data_dir))


def republished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find republished files, whose downstream outputs may be stale."""
    return publication.find_republished_files(_read_file_names(spark, data_dir))


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publication delays and out-of-order counts for reading and factor files."""
    return publication.publication_delay(_read_file_names(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listed files as loaded, not loaded or stale, and flag loaded but unlisted files."""
    loaded_tables = tables.read_readings_and_factors(spark, data_dir)
    return publication.reconcile_loaded_files(
        _read_file_names(spark, data_dir), *loaded_tables
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each job request and report the reason if it cannot run."""
    results = requests.validate(
        tables.job_requests(spark, data_dir), _read_file_names(spark, data_dir)
    )
    return results.select("request_id", "status", "offered_versions")
