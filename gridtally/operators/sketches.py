"""Approximate market-wide distinct counts and quantiles using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from gridtally.functions import energy
from gridtally.operators.readings import get_usable_readings, drop_null_flows

# 2^14 registers: at most 16 kB per sketch, and a standard error below 1%.
_HLL_LOG_REGISTERS = 14
# This KLL sketch size gives a rank error of about 0.1%.
_KLL_SIZE = 3000


def build_daily_meter_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the reporting meters per version, period and day."""
    # Hash the meter ID first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("meter_id"), _HLL_LOG_REGISTERS)
    return (
        get_usable_readings(readings)
        .groupBy("version", "period", "reading_date")
        .agg(count("*").alias("reading_rows"), sketch.alias("sketch"))
    )


def estimate_distinct_meters(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct meter counts per day, period and version."""
    keys = ["version", "period", "reading_date"]
    grain = (
        when(grouping("period") == 1, "version")
        .when(grouping("reading_date") == 1, "period")
        .otherwise("day")
    )
    return (
        sketches.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            grain.alias("grain"),
            F.sum("reading_rows").alias("reading_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("meters"),
        )
        .select("grain", *keys, "reading_rows", "meters")
    )


def estimate_hourly_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 of the published values per period, version, flow and hour."""
    keys = ["period", "version", "flow"]
    sketches = energy.build_hour_columns(
        f"kll_sketch_agg_double({{hour}}, {_KLL_SIZE})"
    )
    quantiles = expr(
        "kll_sketch_get_quantile_double(sketch, array(0.5D, 0.95D, 0.99D))"
    )
    return (
        drop_null_flows(get_usable_readings(readings))
        .groupBy(*keys)
        .agg(*energy.build_hour_columns("count({hour})", "samples_"), *sketches)
        .select(*keys, energy.unpivot_hours(samples="samples_{hour}", sketch="{hour}"))
        .filter("samples > 0")
        .withColumn("quantiles", quantiles)
        .selectExpr(
            *keys,
            "hour_no",
            "samples",
            "quantiles[0] AS p50",
            "quantiles[1] AS p95",
            "quantiles[2] AS p99",
        )
    )
