"""Resumable backfill that writes the reports one month at a time."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from gridtally.jobs.reports import mark_reported, store_days, store_months
from gridtally.jobs.warehouse import Warehouse
from gridtally.operators import consumption
from gridtally.operators.factors import prune_superseded_factors
from gridtally.operators.readings import (
    build_energy_calendar,
    with_energy,
    drop_null_flows,
)
from gridtally.runtime import cached, create_local_df
from gridtally.schema import SCOPE_KEY
from gridtally.storage import staged


def iter_backfill_steps(
    readings: DataFrame, factors: DataFrame, warehouse: Warehouse
) -> Iterator[tuple[str, str]]:
    """Run one attempt, yielding the period and ``daily`` or ``monthly`` after each report write.

    A period is checkpointed as finished only after both its reports are written. The next attempt
    finds the pending periods from that checkpoint alone, and overwrites any partial output.

    Each input is scanned once, before the first report, and staged as roughly one row per meter
    and pending period. Each period then reads only its own staged partition.
    """
    checkpoint = warehouse.finished_periods
    finished = dict(checkpoint.read().collect())
    next_load_no = warehouse.loaded_files.next_number()
    attempt = max(finished.values(), default=0) + 1
    is_pending = ~col("period").isin(list(finished))
    # Partition by hash, since a malformed period may not be a valid directory name.
    partition_key = xxhash64("period")
    with (
        staged(
            build_energy_calendar(with_energy(readings.filter(is_pending))),
            partition_key,
        ) as totals,
        staged(
            prune_superseded_factors(factors.filter(is_pending)), partition_key
        ) as latest_factors,
    ):
        for (period,) in sorted(
            drop_null_flows(totals).select("period").distinct().collect()
        ):
            in_period = col("period") == period
            in_partition = in_period & (col("part") == xxhash64(lit(period)))
            inputs = totals.filter(in_partition), latest_factors.filter(in_partition)
            # Include scopes from the load log to cover those whose files no longer have any rows.
            loaded_scopes = (
                warehouse.loaded_files.changes().filter(in_period).select(*SCOPE_KEY)
            )
            with cached(
                consumption.build_report_calendar(*inputs, totalled=True)
            ) as calendar:
                scopes = calendar.select(*SCOPE_KEY).union(loaded_scopes)
                # A period that is new to a table has no existing partitions to clear.
                store_days(
                    calendar, warehouse, scopes if warehouse.daily.has(period) else None
                )
                yield period, "daily"
                store_months(
                    calendar,
                    warehouse,
                    scopes if warehouse.monthly.has(period) else None,
                )
            entry = create_local_df(
                warehouse.spark, [(period, attempt)], checkpoint.schema
            )
            mark_reported(entry, next_load_no, warehouse)
            checkpoint.upsert(entry, checkpoint.next_number())
            yield period, "monthly"


def backfill(
    readings: DataFrame, factors: DataFrame, warehouse: Warehouse
) -> list[str]:
    """Write the reports for all pending periods and return those periods."""
    steps = iter_backfill_steps(readings, factors, warehouse)
    return [period for period, report in steps if report == "monthly"]


def get_backfill_totals(warehouse: Warehouse) -> DataFrame:
    """Return each scope's stored row counts and energy totals, and the attempt that finished it."""
    monthly = (
        warehouse.monthly.read()
        .groupBy(*SCOPE_KEY)
        .agg(
            count("*").alias("monthly_rows"),
            F.sum("energy_stn").alias("energy_stn"),
            F.sum("energy_or").alias("energy_or"),
        )
    )
    daily = (
        warehouse.daily.read().groupBy(*SCOPE_KEY).agg(count("*").alias("daily_rows"))
    )
    return (
        monthly.join(daily, SCOPE_KEY, "left")
        .join(warehouse.finished_periods.read(), "period", "left")
        .select(
            *SCOPE_KEY,
            "daily_rows",
            "monthly_rows",
            "energy_stn",
            "energy_or",
            "attempt",
        )
    )
