"""Estimate the probability that each preliminary daily reading is revised in the final version.

Gaps, flat estimates and duplicate rows tend to be corrected, and some meters are revised far more
often than others. The score is the meter's historical revision rate on days with the same data
quality flags (`symptoms`), smoothed towards the market rate when the meter has few such days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    struct,
    when,
)

from gridtally.functions import energy
from gridtally.operators.readings import get_usable_readings, drop_null_flows
from gridtally.schema import (
    FINAL_VERSION,
    FOLDER_KEY,
    HOURS,
    HOURS_PER_DAY,
    PRELIMINARY_VERSION,
)
from gridtally.storage import materialize

_METER_DAY_KEY = [*FOLDER_KEY, "meter_id", "flow", "reading_date"]

# Weight of the prior rate, expressed as a number of observed days.
_PRIOR_DAYS = 10
# Prior revision rates for days with and without data quality issues.
_FLAWED_PRIOR_RATE = 0.5
_CLEAN_PRIOR_RATE = 0.05


def _build_labelled_days(
    readings: DataFrame, preliminary_version: str, final_version: str
) -> DataFrame:
    """Return each preliminary day's `symptoms` flags and `revised` label (null until known)."""
    is_preliminary = col("version") == preliminary_version

    def any_preliminary(condition: Column) -> Column:
        return bool_or(is_preliminary & condition).eqNullSafe(True)

    quality_flags = struct(
        any_preliminary(energy.count_hours() < HOURS_PER_DAY).alias("has_gap"),
        any_preliminary(energy.count_hours() < HOURS_PER_DAY - 2).alias("has_long_gap"),
        any_preliminary(greatest(*HOURS) == least(*HOURS)).alias("is_flat"),
        any_preliminary(col("energy") == 0).alias("is_zero"),
        (count_if(is_preliminary) > 1).alias("is_repeated"),
    )
    preliminary_energy = col("before")
    final_energy = col("after")
    return (
        drop_null_flows(
            get_usable_readings(
                readings.filter(col("version").isin(preliminary_version, final_version))
            )
        )
        .withColumn("energy", energy.sum_hours())
        .groupBy(*_METER_DAY_KEY)
        .agg(
            quality_flags.alias("symptoms"),
            F.sum(when(is_preliminary, col("energy"))).alias("before"),
            F.sum(when(~is_preliminary, col("energy"))).alias("after"),
        )
        .filter(preliminary_energy.isNotNull())
        .withColumn(
            "revised",
            when(
                final_energy.isNotNull(),
                energy.energies_differ(preliminary_energy, final_energy),
            ),
        )
        .select(*_METER_DAY_KEY, "symptoms", "revised")
    )


def _smoothed_rate(
    revised_days: Column, total_days: Column, prior_rate: Column
) -> Column:
    return (revised_days + _PRIOR_DAYS * prior_rate) / (total_days + _PRIOR_DAYS)


def estimate_revision_risk(
    readings: DataFrame,
    period: str,
    preliminary_version: str = PRELIMINARY_VERSION,
    final_version: str = FINAL_VERSION,
) -> DataFrame:
    """Estimate the revision `risk` (0 to 1) of each preliminary day in `period` from prior periods.

    `revised` is populated where the final version is already published. It never affects the score.
    """
    labelled_days = materialize(
        _build_labelled_days(
            readings.filter(col("period") <= period), preliminary_version, final_version
        ),
        "days",
    )
    training_label = when(col("period") < period, col("revised"))
    has_quality_issue = expr(
        "symptoms.has_gap OR symptoms.is_flat OR symptoms.is_repeated"
    )
    prior_rate = when(has_quality_issue, _FLAWED_PRIOR_RATE).otherwise(
        _CLEAN_PRIOR_RATE
    )
    # Safe to broadcast: at most one row per combination of the five flags.
    market_rates = labelled_days.groupBy("symptoms").agg(
        _smoothed_rate(
            count_if(training_label), count(training_label), prior_rate
        ).alias("market_rate")
    )
    meter_flags_window = Window.partitionBy("agent", "meter_id", "symptoms")
    risk = _smoothed_rate(
        count_if(training_label).over(meter_flags_window),
        count(training_label).over(meter_flags_window),
        col("market_rate"),
    )
    return (
        labelled_days.join(broadcast(market_rates), "symptoms")
        .select(*_METER_DAY_KEY, "revised", risk.alias("risk"))
        .filter(col("period") == period)
    )
