"""Queries that build, write, refresh and export consumption reports from the loaded tables."""

from contextlib import closing
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridtally import storage
from gridtally.jobs import backfill, current_version, export, reports
from gridtally.jobs.warehouse import Warehouse
from gridtally.operators import consumption
from gridtally.operators.joins import attach
from gridtally.runtime import run_concurrently
from gridtally.schema import SCOPE_KEY, SERIES_KEY, SERIES_DAY_KEY
from gridtally.sources.tables import job_requests, read_readings_and_factors


def monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly report of published and adjusted energy per meter and flow."""
    return reports.store_monthly(
        *read_readings_and_factors(spark, data_dir), Warehouse.temporary(spark)
    )


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily report of adjusted energy per meter, flow and day."""
    daily = reports.store_daily(
        *read_readings_and_factors(spark, data_dir), Warehouse.temporary(spark)
    )
    return daily.drop("energy_stn")


def sort_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report sorted by scope, meter and flow."""
    return consumption.build_monthly_report(
        *read_readings_and_factors(spark, data_dir)
    ).sort(*SERIES_KEY)


def sort_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report sorted by scope, meter, flow and date."""
    daily = consumption.build_daily_report(*read_readings_and_factors(spark, data_dir))
    return daily.select(*SERIES_DAY_KEY, "energy_or", "factor_status").sort(
        *SERIES_DAY_KEY
    )


def sink_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly report partitioned by scope and read it back, skipping input validation."""
    table = Warehouse.temporary(spark).monthly
    table.replace(
        consumption.build_monthly_report(*read_readings_and_factors(spark, data_dir))
    )
    return table.read()


def sink_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report partitioned by scope and read it back, skipping input validation."""
    table = Warehouse.temporary(spark).daily
    table.replace(
        consumption.build_daily_report(*read_readings_and_factors(spark, data_dir))
    )
    return table.read()


def adjust_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each reading's 24 hourly values by the meter's loss factor."""
    return consumption.adjust_hourly(*read_readings_and_factors(spark, data_dir))


def requested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly report for the requested scopes only."""
    inputs = read_readings_and_factors(spark, data_dir)
    return consumption.requested_reports(job_requests(spark, data_dir), *inputs)


def export_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scope's daily and monthly report files and read their lines back."""
    output_dir = storage.new_scratch_path(spark, "export")
    scopes = export.export_reports(
        *read_readings_and_factors(spark, data_dir), output_dir
    )
    return export.read_reports(scopes, output_dir)


def refresh_reports_after_late_files(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-02-12 00:00:00"
) -> DataFrame:
    """Write the reports as of `cutoff`, apply late data, and return old and new monthly values."""
    readings, factors = read_readings_and_factors(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    before_cutoff = ~reports.published_since(cutoff)
    initial_calendar = storage.materialize(
        consumption.build_report_calendar(
            readings.filter(before_cutoff), factors.filter(before_cutoff)
        ),
        "first-report",
    )
    writers = (reports.store_days, reports.store_months)
    run_concurrently(
        spark, *(partial(writer, initial_calendar, warehouse) for writer in writers)
    )
    late_scopes = reports.late_scopes(readings, factors, cutoff)
    reports.refresh_scopes(readings, factors, late_scopes, warehouse)
    previous_monthly = consumption.calendar_to_monthly_report(
        initial_calendar
    ).selectExpr(
        *SERIES_KEY, "energy_or AS previous_or", "factor_status AS previous_status"
    )
    return (
        attach(
            warehouse.monthly.read(),
            late_scopes.withColumn("refreshed", lit(1)),
            SCOPE_KEY,
            "left",
        )
        .withColumn("refreshed", col("refreshed").isNotNull())
        .join(previous_monthly, SERIES_KEY, "left")
    )


def resume_report_backfill(
    spark: SparkSession, data_dir: str, stop_after: int = 3
) -> DataFrame:
    """Interrupt a report backfill after `stop_after` writes, resume it, and return stored totals.

    By default the interruption falls between the daily and monthly writes of the second period.
    """
    inputs = read_readings_and_factors(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with closing(backfill.iter_backfill_steps(*inputs, warehouse)) as first_attempt:
        list(islice(first_attempt, stop_after))
    backfill.backfill(*inputs, warehouse)
    return backfill.get_backfill_totals(warehouse)


def merge_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's oldest version, merge in newer ones, and return the current daily rows."""
    warehouse = Warehouse.temporary(spark)
    calendar = storage.materialize(
        current_version.build_versioned_calendar(
            *read_readings_and_factors(spark, data_dir)
        ),
        "versions",
    )
    current_version.merge_versions(calendar.filter("version_no = 1"), warehouse)
    current_version.merge_versions(calendar.filter("version_no > 1"), warehouse)
    return warehouse.current_daily.read().drop("version_published_at")
