"""Catalog of published files, derived from their paths without reading their contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from gridtally.functions import names
from gridtally.schema import (
    FACTORS_FAMILY,
    FILE_KEY,
    FOLDER_KEY,
    READINGS_FAMILY,
    SCOPE_KEY,
)
from gridtally.selection import SELECT_ALL, Selection


def filter_valid_files(
    files: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Filter to valid files that match `selection`, and add the columns parsed from `path`."""
    path = col("path")
    parsed_files = files.filter(names.is_valid_file(path)).withColumns(
        names.parse_path_columns(path)
    )
    return selection.apply(parsed_files)


def filter_report_inputs(files: DataFrame) -> DataFrame:
    """Filter to reading and factor files, and add an `is_reading` flag."""
    family = col("family")
    return files.filter(family.isin(READINGS_FAMILY, FACTORS_FAMILY)).withColumn(
        "is_reading", family == READINGS_FAMILY
    )


def build_file_catalog(listing: DataFrame) -> DataFrame:
    """Return one row per path in a month folder, with parsed columns and an `is_valid` flag."""
    path = col("path")
    return (
        listing.filter(names.is_in_month_folder(path))
        .select("path")
        .distinct()
        .withColumns(
            {**names.parse_path_columns(path), "is_valid": names.is_valid_file(path)}
        )
    )


def list_files(listing: DataFrame) -> DataFrame:
    """Return the latest listing entry for each file in a month folder, including invalid files."""
    path = col("path")
    return (
        listing.filter(names.is_in_month_folder(path))
        .groupBy(path)
        .agg(F.max(struct("published_at", "size_bytes")).alias("latest"))
        .withColumns(names.parse_path_columns(path))
        .select(*FOLDER_KEY, "file_name", "latest.size_bytes", "latest.published_at")
    )


def list_periods(listing: DataFrame) -> DataFrame:
    """List each company's month folders with their file counts, including invalid files."""
    return (
        build_file_catalog(listing)
        .groupBy(*FOLDER_KEY)
        .agg(count("*").alias("files"))
        .select(
            *FOLDER_KEY,
            names.period_year().alias("period_year"),
            names.period_month().alias("period_month"),
            "files",
        )
    )


def list_families(files: DataFrame) -> DataFrame:
    """List the distinct file families in each month folder."""
    return files.select(*FOLDER_KEY, "family").distinct()


def list_versions(files: DataFrame) -> DataFrame:
    """List the distinct file families in each scope."""
    return files.select(*SCOPE_KEY, "family").distinct()


def collect_family_versions(files: DataFrame) -> DataFrame:
    """Collect the available versions per month folder and family into a sorted array."""
    return (
        list_versions(files)
        .groupBy(*FOLDER_KEY, "family")
        .agg(
            sort_array(collect_list("version")).alias("versions"),
            count("*").alias("version_count"),
        )
    )


def compute_serial_bounds(files: DataFrame) -> DataFrame:
    """Compute the lexicographic min and max serial and the file count per scope and family."""
    return (
        files.select(*FILE_KEY)
        .distinct()
        .groupBy(*SCOPE_KEY, "family")
        .agg(
            F.min("serial").alias("first_serial"),
            F.max("serial").alias("last_serial"),
            count("*").alias("files"),
        )
    )


def summarize_catalog(files: DataFrame) -> DataFrame:
    """Summarize the published serial range per scope and family. The range does not show gaps."""
    return compute_serial_bounds(files).select(
        *SCOPE_KEY,
        "family",
        "first_serial",
        "last_serial",
        names.serial_range("first_serial", "last_serial").alias("serial_range"),
        "files",
    )
