"""Loss-factor coverage of the reports, and the impact of alternative adjustment rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    last,
    struct,
    when,
    zeroifnull,
)

from gridtally.functions import energy
from gridtally.operators import consumption
from gridtally.operators.consumption import INVALID, MISSING, OK
from gridtally.operators.factors import compute_meter_factors, get_usable_factors
from gridtally.operators.readings import aggregate_energy, get_usable_readings
from gridtally.schema import METER_KEY, SCOPE_KEY, SERIES_KEY

UNUSED = "unused"


def factor_coverage(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Count meters and sum energy per scope and factor status.

    Factors that no report uses get the status ``unused``.
    """
    reported_energy = when(col("flow").isNotNull(), energy.sum_hours())
    reported_meters = (
        get_usable_readings(readings)
        .groupBy(*METER_KEY)
        .agg(
            bool_or(energy.is_not_embedded()).alias("eligible"),
            F.sum(reported_energy).alias("energy_stn"),
        )
        .filter("energy_stn IS NOT NULL")
    )
    status = when(col("energy_stn").isNull(), UNUSED).otherwise(
        consumption.factor_status_columns()["factor_status"]
    )
    total_meters = F.sum("meters").over(Window.partitionBy(*SCOPE_KEY))
    return (
        reported_meters.join(compute_meter_factors(factors), METER_KEY, "full")
        .groupBy(*SCOPE_KEY, status.alias("factor_status"))
        .agg(
            count("*").alias("meters"),
            zeroifnull(F.sum("energy_stn")).alias("energy_stn"),
        )
        .withColumn("meter_share", col("meters") / total_meters)
    )


def factor_in_force_impact(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Compare each series' adjusted energy with the result of using point-in-time factors.

    Each reading uses the factor of the latest snapshot at or before its serial, falling back to
    the first snapshot. This as-of lookup uses a union and a window per meter instead of a join.
    """
    snapshots = (
        get_usable_factors(factors)
        .groupBy(*METER_KEY, "serial")
        .agg(F.max("loss_factor").alias("listed"))
        .filter("listed != 0")
    )
    totals = aggregate_energy(readings, [*SERIES_KEY, "serial"])
    meter_window = Window.partitionBy(*METER_KEY).orderBy(
        "serial", col("listed").isNull()
    )
    running_window = meter_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = meter_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of_factor = coalesce(
        last("listed", True).over(running_window),
        first("listed", True).over(full_window),
    )
    series_totals = (
        totals.unionByName(snapshots, allowMissingColumns=True)
        .withColumn("in_force", as_of_factor)
        .filter("listed IS NULL")
        .groupBy(*SERIES_KEY, "in_force")
        .agg(F.sum("energy_stn").alias("energy_stn"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("energy_stn").alias("energy_stn"),
            F.sum(energy.divide_by_factor("energy_stn", "in_force")).alias(
                "energy_in_force"
            ),
            count("in_force").alias("factors_used"),
        )
    )
    return (
        consumption.apply_loss_factors(series_totals, compute_meter_factors(factors))
        .filter(col("factor_status") == OK)
        .select(*SERIES_KEY, "energy_or", "energy_in_force", "factors_used")
    )


def factor_carry_forward(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Estimate adjusted energy for series with a missing or invalid factor.

    The meter's latest valid, unambiguous factor from an earlier month is carried forward.
    """
    unadjusted_series = consumption.build_monthly_report(readings, factors).filter(
        col("factor_status").isin(MISSING, INVALID)
    )
    valid_factors = (
        compute_meter_factors(factors)
        .filter("spellings = 1 AND factor != 0")
        .select(*METER_KEY, struct("period", "factor").alias("source"))
    )
    # An unadjusted month has no valid factor, so the last non-null source is from an earlier month.
    fill_window = (
        Window.partitionBy("agent", "version", "meter_id")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        unadjusted_series.unionByName(valid_factors, allowMissingColumns=True)
        .withColumn("source", last("source", True).over(fill_window))
        .filter("flow IS NOT NULL")
        .select(
            *SERIES_KEY,
            "factor_status",
            "energy_stn",
            col("source.period").alias("source_period"),
            col("source.factor").alias("carried_factor"),
            energy.divide_by_factor("energy_stn", "source.factor").alias(
                "estimated_or"
            ),
        )
    )
