"""Queries on loss factors, their coverage and their impact on the reports."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.jobs import factor_state
from gridtally.jobs.warehouse import Warehouse
from gridtally.operators import factor_audit, factors
from gridtally.operators.joins import attach
from gridtally.sources.tables import loss_factors, read_readings_and_factors
from gridtally.storage import materialize


def latest_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each metering point in each scope."""
    return factors.latest_factors(loss_factors(spark, data_dir))


def factor_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor the reports divide by and the number of code variants summed into it."""
    return factors.compute_meter_factors(loss_factors(spark, data_dir))


def upsert_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored state from each scope's earlier snapshots, then upsert its latest one."""
    snapshots = loss_factors(spark, data_dir)
    latest_serials = materialize(
        factors.get_latest_serials(snapshots), "newest-serials"
    )
    warehouse = Warehouse.temporary(spark)
    factor_state.upsert_snapshots(
        attach(snapshots, latest_serials, latest_serials.columns, "left_anti"),
        warehouse,
    )
    incoming = attach(snapshots, latest_serials, latest_serials.columns, "left_semi")
    return factor_state.upsert_snapshots(incoming, warehouse).drop("serial")


def factor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates in each snapshot."""
    return factors.detect_factor_changes(loss_factors(spark, data_dir))


def factor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the attribute history of each metering point."""
    return factor_state.store_history(
        loss_factors(spark, data_dir), Warehouse.temporary(spark)
    )


def distinct_factor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rows of each scope's snapshots."""
    return factors.deduplicate_factor_rows(loss_factors(spark, data_dir))


def factor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that appear more than once in a snapshot."""
    return factors.factor_conflicts(loss_factors(spark, data_dir))


def factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the meter count and energy without a valid factor, and the unused factor count."""
    return factor_audit.factor_coverage(*read_readings_and_factors(spark, data_dir))


def factor_in_force_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare energy adjusted by the month's last factor and by each day's effective factor."""
    return factor_audit.factor_in_force_impact(
        *read_readings_and_factors(spark, data_dir)
    )


def factor_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted energy by forward-filling missing factors from an earlier month."""
    return factor_audit.factor_carry_forward(
        *read_readings_and_factors(spark, data_dir)
    )
