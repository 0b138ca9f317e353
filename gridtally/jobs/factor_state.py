"""Maintain the current loss-factor state, and a history of the values that upserts overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gridtally.jobs.warehouse import Warehouse
from gridtally.operators import factors as operators
from gridtally.runtime import cached
from gridtally.schema import SCOPE_KEY


def upsert_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert factor rows into the state table: update existing codes, insert new, never delete.

    Returns the new state. Its `outcome` is ``kept`` for the codes that this call did not write.
    """
    state_table = warehouse.factor_state
    upsert_no = state_table.next_number()
    with cached(operators.latest_factors(snapshots)) as incoming:
        existing = state_table.read(within=incoming.select(*SCOPE_KEY))
        state_table.upsert(operators.classify_upserts(existing, incoming), upsert_no)
    outcome = when(col("upsert_no") == upsert_no, col("outcome")).otherwise("kept")
    return (
        state_table.read(numbered=True).withColumn("outcome", outcome).drop("upsert_no")
    )


def store_history(factors: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the factor validity intervals of the companies and versions in `factors`.

    `factors` must contain all months for those companies and versions.
    """
    overwrite_keys = factors.select("agent", "version")
    return warehouse.factor_history.replace(
        operators.factor_history(factors), overwrite_keys
    ).read()
