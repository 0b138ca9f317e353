"""Loss-adjusted consumption reports.

Energy is published as seen from the transmission grid (`energy_stn`). Dividing it by the meter's
loss factor gives the consumption at the meter (`energy_or`). The latest factor in a scope applies
to all its days, so hourly values are summed first and divided once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, nullifzero, when

from gridtally.functions import energy
from gridtally.operators.factors import compute_meter_factors
from gridtally.operators.joins import attach, build_key_filter
from gridtally.operators.readings import (
    calendar_days,
    build_energy_calendar,
    aggregate_energy,
    get_usable_readings,
    with_energy,
    drop_null_flows,
)
from gridtally.operators.requests import REPORT
from gridtally.schema import METER_KEY, SCOPE_KEY, SERIES_KEY, SERIES_DAY_KEY

# Values of `factor_status`, in order of precedence.
EXEMPT = "exempt"
MISSING = "missing"
INVALID = "invalid"
AMBIGUOUS = "ambiguous"
OK = "ok"

REPORT_VALUE_COLUMNS = ["energy_or", "energy_stn", "factor_status"]


def factor_status_columns() -> dict[str, Column]:
    """Build `factor_status` and `divisor` from a meter's `eligible`, `factor` and `spellings`.

    The divisor is 1 for an embedded-only meter. For any other meter, it is null if the factor is
    null or zero.
    """
    is_exempt = ~col("eligible")
    variant_count = col("spellings")
    valid_factor = nullifzero("factor")
    return {
        "factor_status": when(is_exempt, EXEMPT)
        .when(variant_count.isNull(), MISSING)
        .when(valid_factor.isNull(), INVALID)
        .when(variant_count > 1, AMBIGUOUS)
        .otherwise(OK),
        "divisor": when(is_exempt, 1.0).otherwise(valid_factor),
    }


def with_factor_status(totals: DataFrame, meter_factors: DataFrame) -> DataFrame:
    """Add `factor_status` and `divisor` to pre-aggregated totals (a few rows per series).

    `totals` must still include the rows with a null flow. They count towards a meter's eligibility
    for its factor, and are dropped only after that is computed.
    """
    is_eligible = bool_or(energy.is_not_embedded()).over(Window.partitionBy(*METER_KEY))
    return (
        drop_null_flows(totals.withColumn("eligible", is_eligible))
        .join(meter_factors, METER_KEY, "left")
        .withColumns(factor_status_columns())
    )


def apply_loss_factors(totals: DataFrame, meter_factors: DataFrame) -> DataFrame:
    """Apply `with_factor_status` and derive `energy_or` from each `energy_stn` total."""
    energy_or = energy.divide_by_factor("energy_stn", "divisor")
    return with_factor_status(totals, meter_factors).withColumn("energy_or", energy_or)


def adjust_facts(facts: DataFrame) -> DataFrame:
    """Like `apply_loss_factors`, but for totals and factors in a single table, avoiding the join.

    Each row holds either a series' `energy_stn`, with a null `meter_code`, or the latest
    `loss_factor` of a meter code variant. All rows are returned; those with a non-null flow make
    up the report.
    """
    meter_window = Window.partitionBy(*METER_KEY)
    variant_count = count("meter_code").over(meter_window)
    has_all_factors = count("loss_factor").over(meter_window) == variant_count
    meter_columns = {
        "eligible": bool_or(col("meter_code").isNull() & energy.is_not_embedded()).over(
            meter_window
        ),
        "factor": when(has_all_factors, F.sum("loss_factor").over(meter_window)),
        "spellings": when(variant_count > 0, variant_count),
    }
    return (
        facts.withColumns(meter_columns)
        .withColumns(factor_status_columns())
        .withColumn("energy_or", energy.divide_by_factor("energy_stn", "divisor"))
    )


def build_monthly_report(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute published and adjusted energy per series.

    The month is determined by the source folder, regardless of the reading dates.
    """
    totals = aggregate_energy(readings, SERIES_KEY)
    return apply_loss_factors(totals, compute_meter_factors(factors)).select(
        *SERIES_KEY, *REPORT_VALUE_COLUMNS
    )


def build_report_calendar(
    readings: DataFrame, factors: DataFrame, totalled: bool = False
) -> DataFrame:
    """Build a loss-adjusted energy calendar, the compact source for daily and monthly reports.

    Set `totalled` if `readings` is already aggregated by `build_energy_calendar`.
    """
    totals = readings if totalled else build_energy_calendar(with_energy(readings))
    return apply_loss_factors(totals, compute_meter_factors(factors))


def calendar_to_daily_report(calendar: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode a report calendar into the daily report, passing through `extra_columns`."""
    return (
        calendar_days(calendar)
        .withColumn("energy_or", energy.divide_by_factor("energy_stn", "divisor"))
        .select(*SERIES_DAY_KEY, *REPORT_VALUE_COLUMNS, *extra_columns)
    )


def calendar_to_monthly_report(calendar: DataFrame) -> DataFrame:
    """Aggregate a report calendar into the monthly report.

    A series can have several calendar rows, because a folder's dates may span several months.
    """
    return (
        calendar.groupBy(*SERIES_KEY, "factor_status", "divisor")
        .agg(F.sum("energy_stn").alias("energy_stn"))
        .withColumn("energy_or", energy.divide_by_factor("energy_stn", "divisor"))
        .select(*SERIES_KEY, *REPORT_VALUE_COLUMNS)
    )


def build_daily_report(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute published and adjusted energy per series and day."""
    return calendar_to_daily_report(build_report_calendar(readings, factors))


def union_reports(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Union both reports, labelled by the `report` column. Monthly rows have a null date."""
    return (
        daily.withColumn("report", lit("daily"))
        .unionByName(
            monthly.withColumn("report", lit("monthly")), allowMissingColumns=True
        )
        .select("report", *SERIES_DAY_KEY, *REPORT_VALUE_COLUMNS)
    )


def compute_meter_divisors(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute `factor_status` and `divisor` for every meter with a usable reading."""
    return (
        get_usable_readings(readings)
        .groupBy(*METER_KEY)
        .agg(bool_or(energy.is_not_embedded()).alias("eligible"))
        .join(compute_meter_factors(factors), METER_KEY, "left")
        .withColumns(factor_status_columns())
        .select(*METER_KEY, "factor_status", "divisor")
    )


def with_factor(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Join each usable reading to its meter's `factor` and `spellings` (null if unmatched)."""
    return attach(
        get_usable_readings(readings), compute_meter_factors(factors), METER_KEY, "left"
    )


def with_divisor(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Join each usable reading to its meter's `factor_status` and `divisor`."""
    return attach(
        get_usable_readings(readings),
        compute_meter_divisors(readings, factors),
        METER_KEY,
        "left",
    )


def adjust_hourly(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Loss-adjust the hourly values of all usable readings, including duplicates and null flows."""
    return with_divisor(readings, factors).select(
        *SCOPE_KEY,
        "serial",
        "meter_id",
        "flow",
        "reading_date",
        "factor_status",
        *energy.build_hour_columns("try_divide({hour}, divisor)"),
    )


def requested_reports(
    requests: DataFrame, readings: DataFrame, factors: DataFrame
) -> DataFrame:
    """Build the monthly report for the requested scopes, pushing the filter down to the scan."""
    requested_scopes = (
        requests.filter(col("choice") == REPORT)
        .groupBy(*SCOPE_KEY)
        .agg(
            count("*").alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    scope_filter = build_key_filter(requested_scopes.select(*SCOPE_KEY))
    return attach(
        build_monthly_report(scope_filter(readings), scope_filter(factors)),
        requested_scopes,
        SCOPE_KEY,
    )
