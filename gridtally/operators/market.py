"""Company-level and market-level totals and rankings of the monthly report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    lit,
    row_number,
    when,
)

from gridtally.functions import energy
from gridtally.operators import consumption
from gridtally.operators.factors import latest_factors, sum_variant_factors
from gridtally.operators.readings import aggregate_energy
from gridtally.schema import (
    FACTOR_ATTRIBUTES,
    EXPORT_FLOW,
    IMPORT_FLOW,
    SCOPE_KEY,
    SERIES_KEY,
)


def _get_single_factor_rows(
    readings: DataFrame, factors: DataFrame, attributes: list[str]
) -> DataFrame:
    """Return monthly report rows adjusted by exactly one valid factor row, with its attributes."""
    report = consumption.apply_loss_factors(
        aggregate_energy(readings, SERIES_KEY),
        sum_variant_factors(latest_factors(factors, attributes)),
    )
    return report.filter(col("factor_status") == consumption.OK)


def compute_losses_by_voltage_level(
    readings: DataFrame, factors: DataFrame
) -> DataFrame:
    """Compute losses (published minus adjusted energy) per scope, voltage level and flow."""
    published = col("energy_stn")
    adjusted = col("energy_or")
    return (
        _get_single_factor_rows(readings, factors, ["loss_factor", "voltage_level"])
        .groupBy(*SCOPE_KEY, "voltage_level", "flow")
        .agg(
            count("*").alias("meters"),
            F.sum(published).alias("energy_stn"),
            F.sum(adjusted).alias("energy_or"),
            F.sum(published - adjusted).alias("loss_energy"),
        )
        .withColumn("effective_factor", energy.energy_ratio(published, adjusted))
    )


def compute_energy_between_agents(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute the adjusted energy that each importer received from and returned to each exporter.

    A boundary meter is published to both companies, so only the importer's copy is counted.
    """

    def sum_energy_for_flow(flow: str) -> Column:
        return F.sum(when(col("flow") == flow, col("energy_or")).otherwise(0.0))

    return (
        _get_single_factor_rows(readings, factors, FACTOR_ATTRIBUTES)
        .filter(
            col("flow").isin(IMPORT_FLOW, EXPORT_FLOW)
            & (col("importer") == col("agent"))
        )
        .groupBy("period", "version", "importer", "exporter")
        .agg(
            count_distinct("meter_id").alias("meters"),
            sum_energy_for_flow(IMPORT_FLOW).alias("received_or"),
            sum_energy_for_flow(EXPORT_FLOW).alias("returned_or"),
        )
    )


def roll_up_consumption(monthly: DataFrame) -> DataFrame:
    """Roll up the monthly report by company and month, by company, by month and for the market.

    Every grain is also grouped by version and flow.
    """
    base_keys = ["version", "flow"]
    keys = [*base_keys, "agent", "period"]
    grains = {
        "agent_period": ["agent", "period"],
        "agent": ["agent"],
        "period": ["period"],
        "market": [],
    }
    # `grains` must be ordered by grouping ID, which is used as the index here.
    grain = lit(list(grains))[grouping_id()]
    return (
        monthly.groupingSets(
            [base_keys + grain_keys for grain_keys in grains.values()], *keys
        )
        .agg(
            grain.alias("grain"),
            count_distinct("meter_id").alias("meters"),
            F.sum("energy_stn").alias("energy_stn"),
            F.sum("energy_or").alias("energy_or"),
            expr("sum(IF(energy_or IS NULL, energy_stn, 0))").alias("unadjusted_stn"),
        )
        .select("grain", *keys, "meters", "energy_stn", "energy_or", "unadjusted_stn")
    )


def top_meters(monthly: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` meters by adjusted energy per scope and flow, with their energy share.

    The group total is a separate aggregation so that each task can apply the top-N limit before
    the shuffle. No single task has to process all the meters of a large company.
    """
    group_key = [*SCOPE_KEY, "flow"]
    adjusted_rows = monthly.filter("energy_or IS NOT NULL")
    rank_window = Window.partitionBy(*group_key).orderBy(
        expr(energy.round_energy_sql("energy_or")).desc(), "meter_id"
    )
    totals = adjusted_rows.groupBy(*group_key).agg(F.sum("energy_or").alias("total"))
    share = energy.energy_ratio(col("energy_or"), col("total"))
    return (
        adjusted_rows.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(totals, group_key)
        .select(
            *group_key, "place", "meter_id", "energy_or", share.alias("energy_share")
        )
    )
