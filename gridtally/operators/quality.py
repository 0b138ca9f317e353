"""Data quality checks for errors in the readings that would silently propagate to the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    median,
    size,
    sort_array,
    when,
    xxhash64,
)

from gridtally.functions import dates, energy
from gridtally.operators.readings import (
    calendar_days,
    build_energy_calendar,
    aggregate_energy,
    hour_values,
    filter_within_period,
    get_usable_readings,
    with_energy,
    drop_null_flows,
)
from gridtally.operators.repeats import find_duplicate_key_rows, estimate_task_count
from gridtally.schema import HOURS, HOURS_PER_DAY, METER_KEY, SERIES_KEY, SERIES_DAY_KEY

_PADDING_CHARS = " \t\N{NO-BREAK SPACE}"

_MIN_DAYS_FOR_MEDIAN = 3
# Absolute tolerance, so that rounding noise is not flagged when the median energy is zero.
_OUTLIER_FLOOR = 0.0001


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return series days with multiple rows, and their energy with and without exact duplicates."""
    # Shuffle one hash instead of 24 hourly columns. xxhash64 skips nulls, so include a null bitmask.
    curve_hash = xxhash64(energy.hour_bitmask("{hour} IS NULL"), *HOURS)
    hashed_readings = drop_null_flows(get_usable_readings(readings)).select(
        *SERIES_DAY_KEY, curve_hash.alias("curve"), energy.sum_hours().alias("energy")
    )
    return (
        find_duplicate_key_rows(
            hashed_readings, SERIES_DAY_KEY, estimate_task_count(readings)
        )
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_curves"),
            F.sum(col("energy") * col("copies")).alias("energy_stn"),
            F.sum("energy").alias("energy_once"),
        )
    )


def find_counterparty_mismatches(readings: DataFrame) -> DataFrame:
    """Return the days on which companies sharing a border meter have different energy totals.

    Totals include all flows, because the two counterparties use opposite flow labels.
    """
    return (
        aggregate_energy(readings, [*METER_KEY, "reading_date"])
        .groupBy("period", "version", "meter_id", "reading_date")
        .agg(
            sort_array(collect_list("agent")).alias("agents"),
            F.min("energy_stn").alias("least_energy"),
            F.max("energy_stn").alias("greatest_energy"),
        )
        .filter(energy.energies_differ(col("least_energy"), col("greatest_energy")))
    )


def find_meter_code_variants(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Return the meters with multiple code variants.

    Whitespace padding makes one meter appear as several in the reports.
    """

    def select_codes(df: DataFrame, is_reading: bool) -> DataFrame:
        return df.select("agent", "meter_code", lit(is_reading).alias("is_reading"))

    def count_padded_rows(count_col: str) -> Column:
        return F.sum(
            when(col("meter_id") != col("clean_code"), col(count_col)).otherwise(0)
        )

    return (
        select_codes(readings, True)
        .union(select_codes(factors, False))
        .filter("meter_code IS NOT NULL")
        .groupBy("agent", "meter_code")
        .agg(
            count_if("is_reading").alias("reading_rows"),
            count_if(~col("is_reading")).alias("factor_rows"),
        )
        .withColumn("meter_id", energy.meter_id())
        .withColumn("clean_code", btrim("meter_id", lit(_PADDING_CHARS)))
        .groupBy("agent", "clean_code")
        .agg(
            sort_array(collect_list("meter_code")).alias("codes"),
            size(collect_set("meter_id")).cast("bigint").alias("meter_ids"),
            count_padded_rows("reading_rows").alias("padded_readings"),
            count_padded_rows("factor_rows").alias("padded_factors"),
        )
        .filter(size("codes") > 1)
    )


def compute_reading_completeness(readings: DataFrame) -> DataFrame:
    """Compute the count and fraction of the calendar month's hours with a value, per series."""
    rounded_sql = energy.round_energy_sql("{hour}")
    expected_hours = (
        dates.days_in_month(dates.month_start()).cast("bigint") * HOURS_PER_DAY
    )
    return (
        filter_within_period(hour_values(readings))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("days_present"),
            F.sum(energy.count_hours()).alias("hours_present"),
            F.sum(energy.count_hours(f"{rounded_sql} = 0")).alias("zero_hours"),
            F.sum(energy.count_hours(f"{rounded_sql} < 0")).alias("negative_hours"),
        )
        .withColumn("expected_hours", expected_hours)
        .withColumn("completeness", col("hours_present") / col("expected_hours"))
    )


def daily_outliers(readings: DataFrame, max_deviation: float = 0.5) -> DataFrame:
    """Return the days whose energy is an outlier for their series and day type.

    `max_deviation` is the allowed deviation from the median, as a fraction of that median.
    """
    day_type_window = Window.partitionBy(*SERIES_KEY, "day_type")
    median_energy = col("typical_energy")
    deviation = col("energy_stn") - median_energy
    return (
        build_energy_calendar(drop_null_flows(with_energy(readings)))
        # Repartition for the window before exploding, while each month is still a single row.
        .repartition(*SERIES_KEY)
        .transform(calendar_days)
        .withColumn("day_type", dates.day_type())
        .withColumns(
            {
                "typical_energy": median("energy_stn").over(day_type_window),
                "days": count("*").over(day_type_window),
            }
        )
        .filter(col("days") >= _MIN_DAYS_FOR_MEDIAN)
        .filter(
            F.abs(deviation) > _OUTLIER_FLOOR + max_deviation * F.abs(median_energy)
        )
        .select(
            *SERIES_DAY_KEY,
            "day_type",
            "energy_stn",
            median_energy,
            when(deviation > 0, "high").otherwise("low").alias("direction"),
        )
    )
