"""Daily and monthly consumption trends, and meter churn."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    avg,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    size,
    unix_date,
    when,
)

from gridtally.functions import dates, energy
from gridtally.operators.consumption import apply_loss_factors
from gridtally.operators.factors import compute_meter_factors
from gridtally.operators.joins import attach
from gridtally.operators.readings import (
    build_energy_calendar,
    get_usable_readings,
    with_energy,
)
from gridtally.schema import METER_KEY, SERIES_KEY, SERIES_DAY_KEY
from gridtally.storage import materialize

_DAYS_PER_WEEK = 7


def compute_running_consumption(daily_consumption: DataFrame) -> DataFrame:
    """Compute the month-to-date total and seven-day rolling mean of adjusted energy per series."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    week_window = date_window.rangeBetween(1 - _DAYS_PER_WEEK, Window.currentRow)
    return daily_consumption.withColumn("day", unix_date("reading_date")).select(
        *SERIES_DAY_KEY,
        "energy_or",
        F.sum("energy_or").over(cumulative_window).alias("to_date_or"),
        count("*").over(week_window).alias("week_days"),
        avg("energy_or").over(week_window).alias("week_mean_or"),
    )


def month_over_month(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Compare each series' average daily adjusted energy with the previous calendar month's."""
    days_present = F.sum(size(array_compact("days")))
    totals = (
        build_energy_calendar(with_energy(readings))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("energy_stn").alias("energy_stn"), days_present.alias("days_present")
        )
    )
    month_window = Window.partitionBy("agent", "version", "meter_id", "flow").orderBy(
        "month"
    )
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)

    def previous_month_value(column: str) -> Column:
        return when(is_consecutive, lag(column).over(month_window))

    month_ratio = energy.energy_ratio(col("energy_or"), col("previous_or"))
    return (
        apply_loss_factors(totals, compute_meter_factors(factors))
        .withColumn("month", dates.month_start())
        .filter("month IS NOT NULL")
        .select(
            *SERIES_KEY,
            "energy_or",
            "days_present",
            previous_month_value("energy_or").alias("previous_or"),
            previous_month_value("days_present").alias("previous_days"),
        )
        .withColumn(
            "daily_ratio", month_ratio * col("previous_days") / col("days_present")
        )
    )


def meter_churn(readings: DataFrame) -> DataFrame:
    """Return the meters each company gained or lost month over month, and the other company.

    Only consecutive months in which the company has readings of the same version are compared.
    """
    agent_meters = materialize(
        get_usable_readings(readings)
        .select(*METER_KEY)
        .distinct()
        .select("agent", "version", "meter_id", dates.month_start().alias("month")),
        "holdings",
    ).filter("month IS NOT NULL")

    def flag_monthly_presence(keys: list[str]) -> DataFrame:
        """Flag whether each key is present in a month (`now`) and the previous month (`before`)."""
        return (
            agent_meters.withColumn("months_ago", explode(lit([0, 1])))
            .groupBy(*keys, add_months("month", "months_ago").alias("month"))
            .agg(
                expr("bool_or(months_ago = 0) AS now"),
                expr("bool_or(months_ago = 1) AS before"),
            )
        )

    comparable_months = (
        flag_monthly_presence(["agent", "version"])
        .filter("now AND before")
        .drop("now", "before")
    )
    churn_events = (
        flag_monthly_presence(["agent", "version", "meter_id"])
        .filter("now != before")
        .transform(attach, comparable_months, ["agent", "version", "month"])
        .selectExpr(
            "agent",
            "left(string(month), 7) AS period",
            "version",
            "meter_id",
            "IF(now, 'gained', 'lost') AS movement",
            "IF(now, add_months(month, -1), month) AS month",
        )
    )
    # `month` is now the month in which the company lacks the meter, so any match is another company.
    join_keys = ["version", "meter_id", "month"]
    other_agents = agent_meters.groupBy(*join_keys).agg(
        F.min("agent").alias("other_agent")
    )
    return attach(churn_events, other_agents, join_keys, "left").drop("month")
