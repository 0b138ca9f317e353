"""Queries on demand, losses and trading, at company and market level."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.jobs.warehouse import Warehouse
from gridtally.operators import demand, market, sketches, trading, trends
from gridtally.operators.consumption import build_daily_report, build_monthly_report
from gridtally.schema import FINAL_VERSION
from gridtally.sources.tables import (
    loss_factors,
    meter_readings,
    read_readings_and_factors,
)


def hourly_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's published and loss-adjusted hourly load."""
    return demand.hourly_load_curve(*read_readings_and_factors(spark, data_dir))


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly peak hour and load factor."""
    return demand.peak_demand(meter_readings(spark, data_dir))


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's contribution to its company's peak hour."""
    return demand.coincident_peak(meter_readings(spark, data_dir))


def typical_day_profile(
    spark: SparkSession, data_dir: str, version: str = FINAL_VERSION
) -> DataFrame:
    """Build each meter's typical weekday, Saturday and Sunday load profiles."""
    return demand.build_typical_day_profile(meter_readings(spark, data_dir), version)


def losses_by_voltage_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the energy deducted by loss factors per voltage level."""
    return market.compute_losses_by_voltage_level(
        *read_readings_and_factors(spark, data_dir)
    )


def energy_between_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted energy exchanged between exporting and importing companies."""
    return market.compute_energy_between_agents(
        *read_readings_and_factors(spark, data_dir)
    )


def consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly report by company, by month, by both and for the whole market."""
    return market.roll_up_consumption(
        build_monthly_report(*read_readings_and_factors(spark, data_dir))
    )


def top_meters(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return each company's top `places` meters by energy."""
    return market.top_meters(
        build_monthly_report(*read_readings_and_factors(spark, data_dir)), places
    )


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's adjusted energy with the previous month."""
    return trends.month_over_month(*read_readings_and_factors(spark, data_dir))


def running_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's month-to-date energy and seven-day moving average."""
    return trends.compute_running_consumption(
        build_daily_report(*read_readings_and_factors(spark, data_dir))
    )


def meter_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the meters each company gained or lost between consecutive months."""
    return trends.meter_churn(meter_readings(spark, data_dir))


def trading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of connected companies that can be reconciled together."""
    return trading.find_trading_groups(loss_factors(spark, data_dir))


def approx_distinct_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct meter counts per day, month and version from stored daily sketches."""
    table = Warehouse.temporary(spark).meter_sketches
    table.replace(sketches.build_daily_meter_sketches(meter_readings(spark, data_dir)))
    return sketches.estimate_distinct_meters(table.read())


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide energy quantiles per hour, as validation bounds for new readings."""
    return sketches.estimate_hourly_quantiles(meter_readings(spark, data_dir))
