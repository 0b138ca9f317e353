"""Hourly demand: load curves, peaks and typical-day profiles.

Hourly values stay in wide format (24 columns) through the large aggregations, and are unpivoted
only at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from gridtally.functions import dates, energy
from gridtally.operators.consumption import with_factor_status
from gridtally.operators.factors import compute_meter_factors
from gridtally.operators.joins import MAX_LISTED_KEYS, attach, build_key_filter
from gridtally.operators.readings import (
    calendar_days,
    build_energy_calendar,
    hour_values,
    get_usable_readings,
    drop_null_flows,
)
from gridtally.schema import (
    FINAL_VERSION,
    HOURS,
    IMPORT_FLOW,
    METER_KEY,
    SCOPE_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from gridtally.storage import materialize

_CURVE_KEY = [*SCOPE_KEY, "flow"]
_CURVE_DAY_KEY = [*_CURVE_KEY, "reading_date"]

# Limits memory use: a load curve task holds the 24 hourly values of nearly every input reading.
READINGS_PER_TASK = 100_000


def hourly_load_curve(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute published energy, adjusted energy and meter counts per scope, flow and hour.

    Divisors are computed first, using only the readings' key columns. They are then co-partitioned
    with the hourly values by curve and day, so the hourly values are shuffled once. A skewed curve
    (too many readings on one day) is partitioned by meter instead, which costs a second shuffle.
    """
    usable_readings = get_usable_readings(readings)
    # Setting the energy to 1 makes the calendar count the readings per day.
    counts = build_energy_calendar(usable_readings.withColumn("energy_stn", lit(1)))
    calendar = materialize(
        with_factor_status(counts, compute_meter_factors(factors)), "divisors"
    )
    num_tasks, skewed_keys = _estimate_tasks_and_skew(calendar)

    # Repartition first: few tasks read the calendar, but it explodes to about one row per reading.
    divisors = calendar_days(calendar.repartition(num_tasks, *SERIES_KEY)).select(
        *SERIES_DAY_KEY, "divisor"
    )
    hourly_values = drop_null_flows(usable_readings).select(*SERIES_DAY_KEY, *HOURS)
    # Use a union, since a join would require a shuffle by meter.
    rows = hourly_values.unionByName(divisors, allowMissingColumns=True)
    if skewed_keys.isEmpty():
        return _aggregate_load_curves(rows.repartition(num_tasks, *_CURVE_DAY_KEY))
    unskewed_rows = rows.join(
        broadcast(skewed_keys), _CURVE_KEY, "left_anti"
    ).repartition(num_tasks, *_CURVE_DAY_KEY)
    return _aggregate_load_curves(unskewed_rows).union(
        _aggregate_load_curves(rows.transform(build_key_filter(skewed_keys)))
    )


def _estimate_tasks_and_skew(counts: DataFrame) -> tuple[int, DataFrame]:
    """Estimate the task count and the potentially skewed curve keys from a calendar of counts.

    A curve is skewed if one day's readings exceed a quarter of `READINGS_PER_TASK`. The threshold
    rises for very large tables, so there are always fewer than `MAX_LISTED_KEYS` skewed curves.
    """
    total_readings = counts.agg(F.sum("copies")).first()[0] or 0
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(2 * parallelism, -(-total_readings // READINGS_PER_TASK))
    skew_threshold = max(READINGS_PER_TASK / 4, total_readings / MAX_LISTED_KEYS)
    max_daily_counts = counts.groupBy(*_CURVE_KEY).agg(
        F.sum(array_max("days")).alias("readings")
    )
    return num_tasks, max_daily_counts.filter(col("readings") > skew_threshold).select(
        *_CURVE_KEY
    )


def _aggregate_load_curves(rows: DataFrame) -> DataFrame:
    """Aggregate load curves from a union of hourly-value and `divisor` rows per series and day."""
    return (
        rows.groupBy(*SERIES_DAY_KEY)
        .agg(
            *energy.build_hour_columns("sum({hour})"), F.max("divisor").alias("divisor")
        )
        .groupBy(*_CURVE_DAY_KEY)
        .agg(
            *energy.build_hour_columns("zeroifnull(sum({hour}))", "stn_"),
            *energy.build_hour_columns("zeroifnull(sum({hour} / divisor))", "or_"),
            *energy.build_hour_columns("count({hour})", "meters_"),
            *energy.build_hour_columns("count({hour}, divisor)", "adjusted_"),
        )
        .select(
            *_CURVE_DAY_KEY,
            energy.unpivot_hours(
                energy_stn="stn_{hour}",
                energy_or="or_{hour}",
                meters="meters_{hour}",
                unadjusted_meters="meters_{hour} - adjusted_{hour}",
            ),
        )
    )


def _peak_hour_agg() -> Column:
    """Build an aggregate that finds the peak hour across daily rows. Ties go to the earliest."""
    daily_peak = greatest(*HOURS)
    return F.min(
        struct(
            (-daily_peak).alias("rank"),
            col("reading_date").alias("peak_date"),
            array_position(energy.hour_array(), daily_peak)
            .cast("int")
            .alias("peak_hour"),
            daily_peak.alias("peak_energy"),
        )
    )


def _round_daily_values(days: DataFrame, keys: list[str]) -> DataFrame:
    """Drop all-null days and round to three decimals, so summation order cannot break ties."""
    return days.filter(coalesce(*HOURS).isNotNull()).select(
        *keys, *energy.build_hour_columns(energy.round_energy_sql("{hour}"))
    )


def peak_demand(readings: DataFrame) -> DataFrame:
    """Compute each series' peak hour and load factor (mean hourly energy divided by the peak)."""
    peak_energy = col("peak.peak_energy")
    mean_energy = col("total") / col("hours_present")
    return (
        _round_daily_values(hour_values(readings), SERIES_DAY_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            _peak_hour_agg().alias("peak"),
            F.sum(energy.count_hours()).alias("hours_present"),
            F.sum(energy.sum_hours()).alias("total"),
        )
        .select(
            *SERIES_KEY,
            peak_energy,
            "peak.peak_date",
            "peak.peak_hour",
            "hours_present",
            mean_energy.alias("mean_energy"),
            when(peak_energy > 0, mean_energy / peak_energy).alias("load_factor"),
        )
    )


def coincident_peak(readings: DataFrame) -> DataFrame:
    """Find each scope's peak import hour and every meter's contribution to it."""
    scope_day_key = [*SCOPE_KEY, "reading_date"]
    imports = get_usable_readings(readings).filter(col("flow") == IMPORT_FLOW)
    totals = imports.groupBy(*scope_day_key).agg(
        *energy.build_hour_columns("sum({hour})")
    )
    peaks = (
        _round_daily_values(totals, scope_day_key)
        .groupBy(*SCOPE_KEY)
        .agg(_peak_hour_agg().alias("peak"))
        .selectExpr(
            *SCOPE_KEY,
            "peak.peak_date AS reading_date",
            "peak.peak_hour",
            "peak.peak_energy AS peak_total",
        )
    )
    return (
        attach(imports, materialize(peaks, "peaks"), scope_day_key)
        .groupBy(
            *METER_KEY,
            col("reading_date").alias("peak_date"),
            "peak_hour",
            "peak_total",
        )
        .agg(F.sum(element_at(energy.hour_array(), col("peak_hour"))).alias("energy"))
        .filter("energy IS NOT NULL")
        .withColumn("peak_share", try_divide("energy", "peak_total"))
    )


def build_typical_day_profile(
    readings: DataFrame, version: str = FINAL_VERSION
) -> DataFrame:
    """Compute mean, min and max energy per meter, flow, day type and hour, across all months."""
    profile_key = ["agent", "meter_id", "flow", "day_type"]
    return (
        hour_values(readings.filter(col("version") == version))
        .withColumn("day_type", dates.day_type())
        .groupBy(*profile_key)
        .agg(
            energy.hour_array("count({hour})").alias("samples"),
            energy.hour_array("sum({hour})").alias("total"),
            energy.hour_array("min({hour})").alias("least_energy"),
            energy.hour_array("max({hour})").alias("greatest_energy"),
        )
        .select(
            *profile_key,
            posexplode(
                arrays_zip("samples", "total", "least_energy", "greatest_energy")
            ).alias("hour_index", "hour"),
        )
        .filter("hour.samples > 0")
        .selectExpr(
            *profile_key,
            "hour_index + 1 AS hour_no",
            "hour.samples",
            "hour.total / hour.samples AS mean_energy",
            "hour.least_energy",
            "hour.greatest_energy",
        )
    )
