"""Detection of missing and stuck hourly values, and imputation of missing hours.

Processing uses one row per series and day. Only the relevant hours are kept as separate rows, and
a window partition never spans more than one series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    dayofmonth,
    explode,
    expr,
    floor,
    lead,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from gridtally.functions import bits, dates, energy
from gridtally.operators.readings import (
    hour_values,
    filter_within_period,
    get_usable_readings,
    drop_null_flows,
)
from gridtally.schema import HOURS, HOURS_PER_DAY, SERIES_KEY, SERIES_DAY_KEY

# Sentinel bit after the last hour, which terminates any run of unset bits.
_END_OF_DAY_BIT = 1 << HOURS_PER_DAY


def _to_epoch_hour(date: Column | str, hour_index: Column) -> Column:
    """Convert a date and hour index to hours since the Unix epoch, so runs can span midnight."""
    return unix_date(date).cast("bigint") * HOURS_PER_DAY + hour_index


def _from_epoch_hour(epoch_hour: Column, prefix: str) -> list[Column]:
    epoch_day = floor(epoch_hour / HOURS_PER_DAY).cast("int")
    hour_no = (pmod(epoch_hour, HOURS_PER_DAY) + 1).cast("int")
    return [
        date_from_unix_date(epoch_day).alias(f"{prefix}_date"),
        hour_no.alias(f"{prefix}_hour"),
    ]


def _merge_adjacent_intervals(intervals: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge adjacent (`start`, `hours`) intervals with the same series and `extra_keys` into runs.

    Uses the gaps-and-islands technique: within a run, an interval's start minus the total hours of
    all preceding intervals is constant.
    """
    ordered_window = Window.partitionBy(*SERIES_KEY, *extra_keys).orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        intervals.withColumn(
            "run", col("start") - zeroifnull(F.sum("hours").over(preceding_window))
        )
        .groupBy(*SERIES_KEY, "run", *extra_keys)
        .agg(F.min("start").alias("start"), F.sum("hours").alias("run_hours"))
    )


def missing_hour_runs(readings: DataFrame) -> DataFrame:
    """Find runs of missing hours between each series' first and last reading date in the month."""
    monthly_bitmasks = (
        filter_within_period(drop_null_flows(get_usable_readings(readings)))
        .withColumn("day", dayofmonth("reading_date"))
        .withColumn("measured", energy.hour_bitmask("{hour} IS NOT NULL"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("reading_date").alias("first_date"),
            F.slice(
                dates.aggregate_by_day("bit_or", "measured"),
                F.min("day"),
                F.max("day") - F.min("day") + 1,
            ).alias("days"),
        )
    )
    measured_mask = zeroifnull("measured")
    hour_index = col("hour_index")
    intervals = (
        monthly_bitmasks.select(
            "*", posexplode_outer("days").alias("days_later", "measured")
        )
        .withColumn("reading_date", date_add("first_date", "days_later"))
        .filter(measured_mask != _END_OF_DAY_BIT - 1)
        .withColumn("hour_index", expr(f"explode(sequence(0, {HOURS_PER_DAY - 1}))"))
        .filter(bits.is_unset_run_start(measured_mask, hour_index))
        .select(
            *SERIES_KEY,
            _to_epoch_hour("reading_date", hour_index).alias("start"),
            bits.count_unset_bits_from(
                measured_mask + _END_OF_DAY_BIT, hour_index
            ).alias("hours"),
        )
    )
    return _merge_adjacent_intervals(intervals).select(
        *SERIES_KEY,
        *_from_epoch_hour(col("start"), "start"),
        *_from_epoch_hour(col("start") + col("run_hours") - 1, "end"),
        "run_hours",
    )


def stuck_meter_runs(readings: DataFrame, min_hours: int = HOURS_PER_DAY) -> DataFrame:
    """Find runs of at least `min_hours` in which a series' value is constant."""
    # Bit n (zero-based) is set if the values of hours n and n + 1 differ.
    change_mask_sql = " + ".join(
        f"IF({hour} <=> {next_hour}, 0, {1 << hour_index})"
        for hour_index, (hour, next_hour) in enumerate(zip(HOURS, HOURS[1:]))
    )
    end_mask = col("ends")
    hour_index = col("hour_index")
    hours = col("hours")
    intervals = (
        hour_values(readings)
        .select(
            *SERIES_DAY_KEY,
            *energy.build_hour_columns(energy.round_energy_sql("{hour}")),
        )
        .withColumn("ends", expr(f"{change_mask_sql} + {_END_OF_DAY_BIT >> 1}"))
        .select(
            *SERIES_DAY_KEY,
            end_mask,
            posexplode(energy.hour_array()).alias("hour_index", "energy"),
        )
        .filter(
            col("energy").isNotNull() & bits.is_bit_set(end_mask * 2 + 1, hour_index)
        )
        .withColumn("hours", bits.count_unset_bits_from(end_mask, hour_index) + 1)
        # A short interval that touches neither day boundary cannot be part of a long run.
        .filter(
            (hour_index == 0)
            | (hour_index + hours == HOURS_PER_DAY)
            | (hours >= min_hours)
        )
        .select(
            *SERIES_KEY,
            _to_epoch_hour("reading_date", hour_index).alias("start"),
            hours,
            "energy",
        )
    )
    return (
        _merge_adjacent_intervals(intervals, "energy")
        .filter(col("run_hours") >= min_hours)
        .select(
            *SERIES_KEY, *_from_epoch_hour(col("start"), "start"), "run_hours", "energy"
        )
    )


def _with_absent_days(daily_rows: DataFrame) -> DataFrame:
    """Fill date gaps in each series with copies of the preceding row, flagged as `absent`."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("reading_date")
    days_to_next = datediff(lead("reading_date").over(series_window), "reading_date")
    return (
        daily_rows.withColumn("gap", coalesce(days_to_next, lit(1)) - 1)
        .withColumn("offset", explode(sequence(lit(0), "gap")))
        .withColumns(
            {
                "reading_date": date_add("reading_date", "offset"),
                "absent": col("offset") > 0,
            }
        )
    )


def fill_missing_hours(readings: DataFrame) -> DataFrame:
    """Impute each missing hour with the series' mean for that hour in the same month.

    Uses the mean for the same day of the week if available, falling back to the mean of all days.
    """
    weekday_mean = col("weekday_mean")
    month_mean = col("month_mean")
    basis = (
        when(weekday_mean.isNotNull(), "weekday")
        .when(month_mean.isNotNull(), "month")
        .otherwise("none")
    )
    series_key_sql = ", ".join(SERIES_KEY)
    return (
        _with_absent_days(filter_within_period(hour_values(readings)))
        .select(
            *SERIES_DAY_KEY,
            weekday("reading_date").alias("weekday"),
            *energy.build_hour_columns("IF(absent, NULL, {hour})"),
        )
        .select(
            "*",
            *energy.build_hour_columns(
                f"avg({{hour}}) OVER (PARTITION BY {series_key_sql})", "month_"
            ),
            *energy.build_hour_columns(
                f"avg({{hour}}) OVER (PARTITION BY {series_key_sql}, weekday)",
                "weekday_",
            ),
        )
        .filter(energy.count_hours() < HOURS_PER_DAY)
        .select(
            *SERIES_DAY_KEY,
            energy.unpivot_hours(
                value="{hour}", weekday_mean="weekday_{hour}", month_mean="month_{hour}"
            ),
        )
        .filter("value IS NULL")
        .select(
            *SERIES_DAY_KEY,
            "hour_no",
            coalesce(weekday_mean, month_mean).alias("estimate"),
            basis.alias("basis"),
        )
    )
