"""Incrementally update the monthly report from streams of readings and factor snapshots.

A new factor, or a meter's first non-embedded reading, changes all of that meter's rows, which a
streaming aggregation cannot emit. The result table therefore doubles as the state store. It holds
a few fact rows per meter: the energy for each flow and the latest factor for each meter code
variant. The report consists of the facts with a non-null flow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from gridtally.operators import consumption, screening
from gridtally.runtime import cached, run_concurrently
from gridtally.schema import METER_KEY, SERIES_KEY
from gridtally.sinks.appended import AppendOnlyTable
from gridtally.sinks.keyed import KeyedTable
from gridtally.streaming.job import StreamJob

# Energy facts have a null `meter_code`; factor facts have a null `flow`.
_FACT_KEY = [*SERIES_KEY, "meter_code"]
_FACT_VALUE_COLUMNS = ["energy_stn", "serial", "loss_factor"]


def _build_fact_stream(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Validate readings and factors, and union them into a single stream of facts."""
    energy_df = screening.screen_readings(readings).select(
        *SERIES_KEY, "energy_stn", *screening.VERDICT
    )
    factors_df = screening.screen_factors(factors).select(
        *METER_KEY, "meter_code", "serial", "loss_factor", *screening.VERDICT
    )
    return energy_df.unionByName(factors_df, allowMissingColumns=True).withColumn(
        "copies", lit(1)
    )


def _aggregate_facts(facts: DataFrame, *apart: str) -> DataFrame:
    """Sum energy and keep the latest factor per fact key. Both are independent of arrival order."""
    latest_factor = F.max(struct("serial", "loss_factor"))
    return facts.groupBy(*_FACT_KEY, *apart).agg(
        F.sum("energy_stn").alias("energy_stn"),
        latest_factor["serial"].alias("serial"),
        latest_factor["loss_factor"].alias("loss_factor"),
        F.sum("copies").alias("copies"),
    )


def _restate_facts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge existing and incoming facts, and recompute the adjusted energy of their meters."""
    return (
        existing_df.selectExpr(*_FACT_KEY, *_FACT_VALUE_COLUMNS, "0 AS copies")
        .union(incoming_df.selectExpr(*_FACT_KEY, *_FACT_VALUE_COLUMNS, "1 AS copies"))
        # Both inputs have only a few rows per meter, so one shuffle serves all downstream steps.
        .repartition(*METER_KEY)
        .transform(_aggregate_facts)
        .transform(consumption.adjust_facts)
        .select(*_FACT_KEY, *_FACT_VALUE_COLUMNS, "energy_or", "factor_status")
    )


class MonthlyReportJob(StreamJob):
    """Recomputes and upserts the report rows for the meters in each micro-batch."""

    def __init__(self, readings: DataFrame, factors: DataFrame, folder: str) -> None:
        super().__init__(_build_fact_stream(readings, factors), folder)
        screened_df = _aggregate_facts(self.stream, *screening.VERDICT)
        self.facts = KeyedTable(
            self.spark,
            f"{folder}/result",
            _restate_facts(screened_df, screened_df).schema,
            _FACT_KEY,
        )
        self.quarantine = AppendOnlyTable(
            self.spark, f"{folder}/quarantine", screening.unusable(screened_df).schema
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_facts(batch_df, *screening.VERDICT)) as screened_df:
            incoming_df = screening.usable(screened_df)
            # Read the state from before this batch so that a replayed batch is not double-counted.
            existing_df = self.facts.read(
                before=batch_id, within=incoming_df.select(*METER_KEY)
            )
            run_concurrently(
                self.spark,
                lambda: self.facts.upsert(
                    _restate_facts(existing_df, incoming_df), batch_id
                ),
                lambda: self.quarantine.append(
                    screening.unusable(screened_df), batch_id
                ),
            )

    def read(self) -> DataFrame:
        report_df = self.facts.read().filter("flow IS NOT NULL")
        return report_df.select(*SERIES_KEY, *consumption.REPORT_VALUE_COLUMNS)
