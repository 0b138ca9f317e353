"""Forecast the next week from a weekly seasonal pattern and a recent level.

The pattern is the median of historical values for the same day type, and the level is the median
ratio of historical values to that pattern. Both are recency-weighted, with much faster decay for
the level. Medians are robust to the holidays, spikes and duplicate rows common in the readings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    date_add,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    percentile,
    rank,
    row_number,
    sequence,
    when,
)

from gridtally.functions import dates, energy
from gridtally.operators.readings import (
    hour_values,
    filter_within_period,
    get_usable_readings,
)
from gridtally.schema import FINAL_VERSION, HOURS_PER_DAY, IMPORT_FLOW

HORIZON_DAYS = 7
MIN_HISTORY_DAYS = 28

# Weight of the latest day. Percentile weights must be integers; older days decay to a minimum of 1.
_MAX_WEIGHT = 1_000_000


@dataclass(frozen=True)
class HalfLives:
    """Half-lives of the pattern and level recency weights, in observed days of a series."""

    pattern: float = 91
    level: float = 5


def _recency_weighted_median(value: Column, half_life: float) -> Column:
    weight = ceil(_MAX_WEIGHT * F.pow(0.5, (col("age") - 1) / half_life))
    return percentile(value, 0.5, greatest(weight, lit(1)))


def _add_forecast_rows(
    df: DataFrame, series_keys: list[str], start_date: Column, slots: int
) -> DataFrame:
    """Rank each series' days before `start_date` by recency and add rows for the forecast horizon.

    The new rows have a null value. They are exploded from the first row with an `age` of
    `MIN_HISTORY_DAYS`, so series with too little history get none.
    """
    is_past = col("date") < start_date
    recency_window = Window.partitionBy(*series_keys).orderBy(~is_past, desc("date"))
    ranked_df = df.withColumns(
        {
            "age": when(is_past, dense_rank().over(recency_window)),
            "opens_day": rank().over(recency_window)
            == row_number().over(recency_window),
        }
    )
    is_anchor_row = col("opens_day") & (col("age") == MIN_HISTORY_DAYS)
    last_target = when(is_anchor_row, HORIZON_DAYS * slots - 1).otherwise(-1)
    target = col("target")
    is_observed = target < 0
    return ranked_df.withColumn(
        "target", explode(sequence(lit(-1), last_target))
    ).select(
        *series_keys,
        when(is_observed, col("date"))
        .otherwise(date_add(start_date, (target / slots).cast("int")))
        .alias("date"),
        when(is_observed, col("slot")).otherwise(target % slots + 1).alias("slot"),
        when(is_observed, col("value")).alias("value"),
        when(is_observed, col("age")).alias("age"),
    )


def _forecast_series(
    df: DataFrame,
    series_keys: list[str],
    first_day: str,
    half_lives: HalfLives,
    slots: int,
) -> DataFrame:
    """Forecast each series' `value` per 1-based `slot` for the week starting on `first_day`."""
    start_date = lit(first_day).cast("date")
    value = col("value")
    training_value = when(col("age").isNotNull() & (F.abs(value) < float("inf")), value)
    series_window = Window.partitionBy(*series_keys)
    seasonal_window = Window.partitionBy(*series_keys, "slot", dates.day_type("date"))
    pattern = coalesce(
        _recency_weighted_median(training_value, half_lives.pattern).over(
            seasonal_window
        ),
        avg(training_value).over(series_window),
        lit(0.0),
    )
    ratio = energy.energy_ratio(training_value, col("pattern"))
    level = coalesce(
        _recency_weighted_median(ratio, half_lives.level).over(series_window), lit(1.0)
    )
    return (
        _add_forecast_rows(
            df.filter(col("date") < start_date + HORIZON_DAYS),
            series_keys,
            start_date,
            slots,
        )
        .withColumn("pattern", pattern)
        .withColumn("forecast", col("pattern") * level)
        .filter(col("date") >= start_date)
        .groupBy(*series_keys, col("date").alias("forecast_date"), "slot")
        .agg(
            F.max(value).alias("actual"),
            F.max(when(value.isNull(), col("forecast"))).alias("forecast"),
        )
        .filter("forecast IS NOT NULL")
    )


def daily_consumption_forecast(
    readings: DataFrame,
    first_day: str,
    version: str = FINAL_VERSION,
    half_lives: HalfLives = HalfLives(),
) -> DataFrame:
    """Forecast daily published energy per meter and flow from earlier complete days.

    `actual` is populated for days that are already fully published. It never affects the forecast.
    """
    series_keys = ["agent", "meter_id", "flow"]
    complete_days = (
        filter_within_period(hour_values(readings.filter(col("version") == version)))
        .filter(energy.count_hours() == HOURS_PER_DAY)
        .select(
            *series_keys,
            col("reading_date").alias("date"),
            lit(1).alias("slot"),
            energy.sum_hours().alias("value"),
        )
    )
    return _forecast_series(
        complete_days, series_keys, first_day, half_lives, slots=1
    ).drop("slot")


def hourly_demand_forecast(
    readings: DataFrame,
    first_day: str,
    version: str = FINAL_VERSION,
    half_lives: HalfLives = HalfLives(),
) -> DataFrame:
    """Forecast each company's total hourly import from earlier days.

    `actual` is populated for hours that are already published. It never affects the forecast.
    """
    imports = readings.filter(
        (col("version") == version) & (col("flow") == IMPORT_FLOW)
    )
    demand = (
        filter_within_period(get_usable_readings(imports))
        .groupBy("agent", col("reading_date").alias("date"))
        .agg(energy.hour_array("sum({hour})").alias("hours"))
        .selectExpr("agent", "date", "posexplode(hours) AS (hour_index, value)")
        .selectExpr("agent", "date", "hour_index + 1 AS slot", "value")
        .filter("value IS NOT NULL")
    )
    forecast = _forecast_series(
        demand, ["agent"], first_day, half_lives, slots=HOURS_PER_DAY
    )
    return forecast.withColumnRenamed("slot", "hour_no")
