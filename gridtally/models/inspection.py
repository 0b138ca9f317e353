"""Rank meters whose load deviates persistently from both their own baseline and their peers.

All meters are evaluated over the same window of recent calendar days. Each day's available hours
are compared with the same hours on historical days of the same day type. Days with no values also
count towards the result.
"""

import statistics
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    datediff,
    desc,
    explode_outer,
    expr,
    flatten,
    greatest,
    lit,
    median,
    percentile_approx,
    posexplode_outer,
    signum,
    size,
    struct,
    when,
    zeroifnull,
)

from gridtally.functions import dates, energy
from gridtally.operators.factors import get_usable_factors
from gridtally.operators.joins import attach
from gridtally.operators.readings import (
    hour_values,
    filter_within_period,
    get_usable_readings,
)
from gridtally.schema import ENERGY_TOLERANCE, FINAL_VERSION, HOURS
from gridtally.storage import materialize

_SERIES_KEYS = ["agent", "meter_id", "flow"]
_PEER_GROUP_KEYS = ["voltage_level", "flow"]

# Lower bound on the peer spread. Keeps scores finite and the number of distinct scores small.
_MIN_SPREAD = 0.01
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# The relative change when consumption drops to zero.
_ZERO_CONSUMPTION_CHANGE = -2.0

# Actual and baseline energy for each recent day, summed over the hours that are non-null in both.
_DAY_COMPARISON_SQL = """
    filter(transform(recent, day -> struct(
        aggregate(zip_with(day.hours, usual, (now, past) -> nvl2(past, now, NULL)),
                  double(NULL), (total, hour) -> coalesce(total + hour, total, hour)) AS energy,
        aggregate(zip_with(day.hours, usual, (now, past) -> nvl2(now, past, NULL)),
                  double(NULL), (total, hour) -> coalesce(total + hour, total, hour)) AS usual
    )), day -> day.energy IS NOT NULL)
"""


def _find_last_full_day(readings: DataFrame) -> date | None:
    """Return the last date with at least half the median reading count, to skip outlier dates."""
    # Safe to collect: one row per date.
    counts = dict(
        filter_within_period(get_usable_readings(readings))
        .groupBy("reading_date")
        .count()
        .collect()
    )
    median_count = statistics.median(counts.values() or [0])
    return max(
        (day for day, count in counts.items() if 2 * count >= median_count),
        default=None,
    )


def _compute_baseline_changes(
    readings: DataFrame, last_day: Column, recent_days: int
) -> DataFrame:
    """Compare each series' recent days with the same day type in the older half of its history.

    The daily change is the difference from the baseline divided by the mean magnitude of the two.
    It approximates a percentage change when small and stays in [-2, 2] if a meter stops or starts.
    """
    age = col("age")
    actual = col("day.energy")
    baseline = col("day.usual")
    is_older = (age >= recent_days) & (
        2 * age >= F.max(age).over(Window.partitionBy(*_SERIES_KEYS)) + recent_days
    )
    recent = when(age < recent_days, struct(age, energy.hour_array().alias("hours")))
    change = (actual - baseline) / greatest(
        (F.abs(actual) + F.abs(baseline)) / 2, lit(ENERGY_TOLERANCE)
    )
    # Day-type aggregates repeat on every exploded row. Use only the first to avoid double counting.
    is_first_row = zeroifnull("day_no") == 0
    return (
        filter_within_period(hour_values(readings))
        .withColumn("age", datediff(last_day, "reading_date"))
        .filter((age >= 0) & coalesce(*HOURS).isNotNull())
        .withColumn("is_older", is_older)
        .groupBy(*_SERIES_KEYS, dates.day_type())
        .agg(
            F.max("reading_date").alias("last_date"),
            count_if(age >= recent_days).alias("past_days"),
            energy.hour_array("median(IF(is_older, {hour}, NULL))").alias("usual"),
            collect_list(recent).alias("recent"),
        )
        .select("*", posexplode_outer(expr(_DAY_COMPARISON_SQL)).alias("day_no", "day"))
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum(when(is_first_row, col("past_days"))).alias("past_days"),
            flatten(collect_list(when(is_first_row, col("recent.age")))).alias("ages"),
            avg(baseline).alias("usual_energy"),
            avg(actual).alias("recent_energy"),
            median(change).alias("own_change"),
            collect_list(change).alias("daily_changes"),
        )
    )


def _add_missing_day_counts(series: DataFrame, recent_days: int) -> DataFrame:
    """Add `due_days` (days the company published) and `silent_days` (those the series missed)."""
    has_single_series = F.min(struct(*_SERIES_KEYS)) == F.max(struct(*_SERIES_KEYS))
    published_days = size(collect_set("age"))
    companies = (
        series.select(*_SERIES_KEYS, explode_outer("ages").alias("age"))
        .groupBy("agent")
        .agg(
            when(has_single_series, recent_days)
            .otherwise(published_days)
            .alias("due_days")
        )
    )
    meters = series.groupBy("meter_id").agg(F.max(size("ages")).alias("days_anywhere"))
    return attach(
        attach(series, companies, ["agent"]), meters, ["meter_id"]
    ).withColumn("silent_days", col("due_days") - size("ages"))


def _get_latest_voltage_levels(factors: DataFrame) -> DataFrame:
    return (
        get_usable_factors(factors)
        .select("agent", "meter_id", "period", "voltage_level")
        .dropna()
        .distinct()
        .groupBy("agent", "meter_id")
        .agg(expr("max(struct(period, voltage_level)).voltage_level AS voltage_level"))
    )


def _add_peer_stats(series: DataFrame, min_peers: int) -> DataFrame:
    """Add the peer group's median change and spread, falling back to market-wide statistics."""
    compared = series.filter("status = 'compared'")
    has_enough_peers = F.count("own_change") >= min_peers
    quartiles_agg = when(
        has_enough_peers, percentile_approx("own_change", [0.25, 0.5, 0.75])
    )
    market_quartiles = lit(compared.agg(quartiles_agg).first()[0]).cast("array<double>")
    peer_stats = compared.groupBy(*_PEER_GROUP_KEYS).agg(
        quartiles_agg.alias("quartiles")
    )
    quartiles = coalesce("quartiles", market_quartiles)
    reference_group = when(col("quartiles").isNotNull(), "peers").when(
        market_quartiles.isNotNull(), "market"
    )
    return attach(series, peer_stats, _PEER_GROUP_KEYS, "left").withColumns(
        {
            "compared_with": reference_group.otherwise("own past only"),
            "peer_change": zeroifnull(quartiles[1]),
            "spread": greatest(
                (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(_MIN_SPREAD)
            ),
        }
    )


def _rank_by_score(candidates: DataFrame) -> DataFrame:
    """Add `place`, the rank by descending score. Only distinct scores go to a single partition."""
    cumulative_count = F.sum("count").over(Window.orderBy(desc("score")))
    ranks = (
        candidates.groupBy("score")
        .count()
        .select("score", (cumulative_count - col("count") + 1).alias("place"))
    )
    return candidates.join(broadcast(ranks), "score").select(
        "place", *candidates.columns
    )


def detect_abnormal_meters(
    readings: DataFrame,
    factors: DataFrame,
    version: str = FINAL_VERSION,
    last_day: str | None = None,
    recent_days: int = 14,
    min_past_days: int = 14,
    min_peers: int = 5,
    min_change: float = 0.15,
    min_persistence: float = 0.8,
) -> DataFrame:
    """Rank every series with at least one value and flag candidates for field inspection.

    The `recent_days` window ends on `last_day`, which defaults to the market's last full day.
    Peers share a voltage level and flow; their median change controls for seasonal and economic
    effects. Groups smaller than `min_peers` use the market median, as recorded in `compared_with`.
    `persistence` is the fraction of recent days that are missing, or that deviate from that median
    by at least `min_change` in the direction of the overall deviation. `score` is the deviation
    divided by the peer spread and multiplied by `persistence`, so a single outlier day does not
    score. Ties share a `place`. `status` is the first match among:

    - ``short_history``: the series has values on fewer than `min_past_days` earlier days.
    - ``unpublished``: the whole company has readings for less than half of the recent days.
    - ``moved``: the series is silent, but the meter reports under another company or flow.
    - ``silent``: at least `min_persistence` of the days are missing. Treated as zero consumption.
    - ``compared``: all other series.

    Series with one of the first three statuses are not evaluated and have a score of 0.
    """
    version_filter = col("version") == version
    readings = readings.filter(version_filter)
    end_date = lit(last_day or _find_last_full_day(readings)).cast("date")
    series = materialize(
        _compute_baseline_changes(readings, end_date, recent_days).join(
            _get_latest_voltage_levels(factors.filter(version_filter)),
            ["agent", "meter_id"],
            "left",
        ),
        "own-changes",
    )
    is_silent = col("silent_days") >= min_persistence * col("due_days")
    status = (
        when(col("past_days") < min_past_days, "short_history")
        .when(2 * col("due_days") < recent_days, "unpublished")
        .when(is_silent & (2 * col("days_anywhere") >= recent_days), "moved")
        .when(is_silent, "silent")
        .otherwise("compared")
    )
    series = materialize(
        _add_missing_day_counts(series, recent_days).withColumn("status", status),
        "series",
    )

    own_change = when(col("status") == "silent", _ZERO_CONSUMPTION_CHANGE).otherwise(
        col("own_change")
    )
    deviation = col("own_change") - col("peer_change")
    deviating_days = F.filter(
        "daily_changes",
        lambda change: (change - col("peer_change")) * signum(deviation) >= min_change,
    )
    persistence = when(
        col("status").isin("silent", "compared"),
        (size(deviating_days) + col("silent_days")) / col("due_days"),
    )
    score = F.round(F.abs(deviation) / col("spread") * col("persistence"), 2)
    return _rank_by_score(
        _add_peer_stats(series, min_peers)
        .withColumn("own_change", own_change)
        .withColumn("persistence", persistence)
        .withColumn("score", zeroifnull(score))
        .withColumn("inspect", zeroifnull("persistence") >= min_persistence)
        .drop(
            "ages", "daily_changes", "days_anywhere", "due_days", "quartiles", "spread"
        )
    )
