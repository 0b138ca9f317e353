"""Completeness and timeliness checks on the files published by the operator.

Every function takes `files`, the file listing records returned by `catalog.filter_valid_files`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    bit_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    greatest,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    sequence,
    size,
    when,
    zeroifnull,
)

from gridtally.functions import bits, dates
from gridtally.operators.catalog import filter_report_inputs
from gridtally.schema import FACTORS_FAMILY, FILE_KEY, READINGS_FAMILY, SCOPE_KEY


def serial_gaps(files: DataFrame) -> DataFrame:
    """Return the ranges of consecutive missing days for each scope and daily file family."""
    day_index = dayofmonth(dates.daily_file_date()) - 1
    month_length = dates.days_in_month("month")
    published_mask = col("published")
    gap_start = col("start")
    gap_length = bits.count_unset_bits_from(published_mask, gap_start)
    return (
        files.groupBy(*SCOPE_KEY, "family")
        .agg(bit_or(bits.bit_mask(day_index)).alias("published"))
        .filter(published_mask.isNotNull())
        .withColumn("month", dates.month_start())
        # Set a sentinel bit after the last day so that a trailing gap stops at the month end.
        .withColumn("published", published_mask.bitwiseOR(bits.bit_mask(month_length)))
        .withColumn("start", explode(sequence(lit(0), month_length - 1)))
        .filter(bits.is_unset_run_start(published_mask, gap_start))
        .select(
            *SCOPE_KEY,
            "family",
            date_add("month", gap_start).alias("first_day"),
            date_add("month", gap_start + gap_length - 1).alias("last_day"),
            gap_length.alias("missing_days"),
        )
    )


def _get_first_publication_times(files: DataFrame) -> DataFrame:
    """Return the first publication times of the reading and factor files per scope and serial."""
    return (
        filter_report_inputs(files)
        .groupBy(*SCOPE_KEY, "serial")
        .agg(
            F.min(when(col("is_reading"), col("published_at"))).alias("readings_at"),
            F.min(when(~col("is_reading"), col("published_at"))).alias("factors_at"),
        )
    )


def check_scope_readiness(files: DataFrame) -> DataFrame:
    """Check whether each scope has the input files required for its consumption report."""
    has_readings = col("readings_at").isNotNull()
    has_factors = col("factors_at").isNotNull()
    status = (
        when(col("reading_files") == 0, "no_readings")
        .when(col("factor_files") == 0, "no_factors")
        .when(col("undated_readings") > 0, "bad_dates")
        .otherwise("ready")
    )
    return (
        _get_first_publication_times(files)
        .groupBy(*SCOPE_KEY)
        .agg(
            count_if(has_readings).alias("reading_files"),
            count_if(has_factors).alias("factor_files"),
            count_if(~has_factors).alias("unpaired_readings"),
            count_if(~has_readings).alias("unpaired_factors"),
            count_if(has_readings & dates.reading_date().isNull()).alias(
                "undated_readings"
            ),
        )
        .withColumn("status", status)
    )


def pair_daily_files(files: DataFrame, max_hours_apart: int = 24) -> DataFrame:
    """Match each reading file with the factor file of the same serial. Supports streaming input."""
    readings_at = col("readings_at")
    factors_at = col("factors_at")
    max_interval = make_dt_interval(lit(0), lit(max_hours_apart))
    status = (
        when(readings_at.isNull(), "no_readings")
        .when(factors_at.isNull(), "no_factors")
        .when(F.abs(readings_at - factors_at) <= max_interval, "paired")
        .otherwise("late")
    )
    return _get_first_publication_times(files).withColumn("status", status)


def find_complete_months(files: DataFrame) -> DataFrame:
    """Return the complete scopes and the time at which each became complete.

    A scope is complete once it has at least one factor file, plus a reading file for every day.
    This is a single aggregation with one slot per day, so it supports streaming input with
    fixed-size state per scope.
    """
    return (
        filter_report_inputs(files)
        .withColumn("day", when(col("is_reading"), dayofmonth(dates.daily_file_date())))
        .groupBy(*SCOPE_KEY)
        .agg(
            array_compact(dates.aggregate_by_day("min", "published_at")).alias(
                "days_at"
            ),
            F.min(when(~col("is_reading"), col("published_at"))).alias("factors_at"),
        )
        .filter(col("factors_at").isNotNull())
        .filter(size("days_at") == dates.days_in_month(dates.month_start()))
        .select(
            *SCOPE_KEY,
            array_min("days_at").alias("started_at"),
            greatest(array_max("days_at"), "factors_at").alias("complete_at"),
        )
    )


def reconcile_loaded_files(
    files: DataFrame, readings: DataFrame, factors: DataFrame
) -> DataFrame:
    """Reconcile the listed reading and factor files with the rows loaded from them."""

    def summarize_loaded_files(df: DataFrame, family: str) -> DataFrame:
        return (
            df.groupBy(*SCOPE_KEY, "serial")
            .agg(
                F.max("published_at").alias("loaded_at"),
                count("*").alias("loaded_rows"),
            )
            .withColumn("family", lit(family))
        )

    listed = (
        filter_report_inputs(files)
        .groupBy(*FILE_KEY)
        .agg(F.max("published_at").alias("listed_at"))
    )
    loaded = summarize_loaded_files(readings, READINGS_FAMILY).union(
        summarize_loaded_files(factors, FACTORS_FAMILY)
    )
    listed_at = col("listed_at")
    loaded_at = col("loaded_at")
    status = (
        when(loaded_at.isNull(), "not_loaded")
        .when(listed_at.isNull(), "not_listed")
        .when(listed_at > loaded_at, "stale")
        .otherwise("ok")
    )
    return listed.join(loaded, FILE_KEY, "full").select(
        *FILE_KEY,
        status.alias("status"),
        listed_at,
        loaded_at,
        zeroifnull("loaded_rows").alias("loaded_rows"),
    )


def find_republished_files(files: DataFrame) -> DataFrame:
    """Return the files with multiple distinct publication times, and their first and last size."""
    return (
        files.groupBy("path", "published_at")
        .agg(F.max("size_bytes").alias("size"))
        .groupBy("path")
        .agg(
            count("*").alias("publications"),
            F.min("published_at").alias("first_at"),
            F.max("published_at").alias("last_at"),
            min_by("size", "published_at").alias("first_size"),
            max_by("size", "published_at").alias("last_size"),
        )
        .filter("publications > 1")
    )


def publication_delay(files: DataFrame) -> DataFrame:
    """Compute publication delay statistics and count out-of-order files.

    The delay is the number of days from a file's date to its first publication. A file is out of
    order if a later serial was published before it. Percentiles are exact and are computed from a
    histogram of whole days, so no task has to sort all the files of a month.
    """
    group_keys = ["period", "version", "family"]
    later_serials_window = (
        Window.partitionBy(*SCOPE_KEY, "family")
        .orderBy(desc("serial"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = (
        filter_report_inputs(files)
        .groupBy(*FILE_KEY)
        .agg(F.min("published_at").alias("seen_at"))
        .withColumn(
            "delay", datediff(col("seen_at").cast("date"), dates.reading_date())
        )
        .filter(col("delay").isNotNull())
        .withColumn(
            "overtaken", F.min("seen_at").over(later_serials_window) < col("seen_at")
        )
        .groupBy(*group_keys, "delay")
        .agg(count("*").alias("files"), count_if("overtaken").alias("overtaken"))
    )

    def delay_percentile(percent: int) -> Column:
        reaches_percentile = col("files_so_far") * 100 >= col("all_files") * percent
        return F.min(when(reaches_percentile, col("delay")))

    group_window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumn(
            "files_so_far", F.sum("files").over(group_window.orderBy("delay"))
        )
        .withColumn("all_files", F.sum("files").over(group_window))
        .groupBy(*group_keys)
        .agg(
            F.sum("files").alias("files"),
            delay_percentile(50).alias("median_days"),
            delay_percentile(95).alias("p95_days"),
            F.max("delay").alias("max_days"),
            F.sum("overtaken").alias("out_of_order"),
        )
    )
