"""Clean the loaded readings and aggregate them to one row per series and day.

`readings` arguments are the raw loaded rows. Rows are partially aggregated before the shuffle, so
heavily duplicated readings do not cause data skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    dayofmonth,
    explode,
    posexplode_outer,
    trunc,
)

from gridtally.functions import dates, energy
from gridtally.operators.joins import attach
from gridtally.schema import HOURS, METER_KEY, SERIES_KEY, SERIES_DAY_KEY


def clean_readings(readings: DataFrame) -> DataFrame:
    """Add `meter_id` and `reading_date`, and replace NaN hourly values with null."""
    passthrough_cols = [
        name for name in readings.columns if name not in (*HOURS, "reading_date")
    ]
    # Wrap the date in a generator so that a pushed-down filter does not evaluate it a second time.
    reading_date = explode(array(dates.reading_date()))
    return readings.select(
        *passthrough_cols,
        energy.meter_id().alias("meter_id"),
        reading_date.alias("reading_date"),
        *energy.build_hour_columns("nanvl({hour}, NULL)"),
    )


def get_usable_readings(readings: DataFrame) -> DataFrame:
    """Return the cleaned readings with a non-null meter code and reading date."""
    return clean_readings(readings).filter(
        "meter_code IS NOT NULL AND reading_date IS NOT NULL"
    )


def drop_null_flows(df: DataFrame) -> DataFrame:
    """Drop rows with a null flow, since they belong to no series."""
    return df.filter("flow IS NOT NULL")


def filter_within_period(df: DataFrame) -> DataFrame:
    """Keep rows whose `reading_date` falls in their folder's calendar month (`period`)."""
    return df.filter("left(string(reading_date), 7) = period")


def with_energy(readings: DataFrame) -> DataFrame:
    """Return the usable readings with their published energy added as `energy_stn`."""
    return get_usable_readings(readings).withColumn("energy_stn", energy.sum_hours())


def aggregate_energy(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the published energy (`energy_stn`) by `keys`, including duplicate rows."""
    return (
        with_energy(readings)
        .groupBy(*keys)
        .agg(F.sum("energy_stn").alias("energy_stn"))
    )


def build_energy_calendar(
    df: DataFrame, *extra_keys: str, **extra_aggs: Column
) -> DataFrame:
    """Sum the `energy_stn` of dated rows per series and calendar `month`.

    `days` is an array of daily totals and `copies` is the input row count. `extra_keys` are
    additional grouping columns, and `extra_aggs` are additional aggregates keyed by output name.
    """
    return (
        df.withColumn("day", dayofmonth("reading_date"))
        .groupBy(
            *SERIES_KEY, trunc("reading_date", "month").alias("month"), *extra_keys
        )
        .agg(
            F.sum("energy_stn").alias("energy_stn"),
            dates.aggregate_by_day("sum", "energy_stn").alias("days"),
            count("*").alias("copies"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Explode `build_energy_calendar` output into one `energy_stn` row per day with readings."""
    return (
        calendar.drop("energy_stn")
        .select("*", posexplode_outer("days").alias("day_index", "energy_stn"))
        .filter("energy_stn IS NOT NULL")
        .withColumn("reading_date", date_add("month", "day_index"))
        .drop("month", "days", "day_index", "copies")
    )


def hour_values(readings: DataFrame) -> DataFrame:
    """Sum each hour per series and day, including duplicates. Hours with no values stay null."""
    return (
        drop_null_flows(get_usable_readings(readings))
        .groupBy(*SERIES_DAY_KEY)
        .agg(*energy.build_hour_columns("sum({hour})"))
    )


def get_eligible_meters(readings: DataFrame) -> DataFrame:
    """Return the meters with any non-embedded reading. Loss factors apply to all their readings."""
    return (
        get_usable_readings(readings)
        .groupBy(*METER_KEY)
        .agg(
            count("*").alias("reading_rows"),
            count_if(~energy.is_not_embedded()).alias("embedded_rows"),
            count_if(col("flow").isNull()).alias("null_flow_rows"),
        )
        .filter("embedded_rows < reading_rows")
    )


def get_eligible_readings(readings: DataFrame) -> DataFrame:
    """Return all usable readings of the eligible meters, including embedded readings."""
    return attach(
        get_usable_readings(readings),
        get_eligible_meters(readings),
        METER_KEY,
        "left_semi",
    )
