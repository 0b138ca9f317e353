"""Compare and rank the settlement versions that the operator publishes for the same month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, row_number, struct, when

from gridtally.functions import energy
from gridtally.operators.consumption import apply_loss_factors
from gridtally.operators.factors import compute_meter_factors
from gridtally.operators.joins import attach
from gridtally.operators.readings import (
    aggregate_energy,
    get_usable_readings,
    drop_null_flows,
)
from gridtally.schema import (
    FINAL_VERSION,
    FOLDER_KEY,
    PRELIMINARY_VERSION,
    SCOPE_KEY,
    SERIES_KEY,
)


def _with_version_flags(df: DataFrame, old_version: str, new_version: str) -> DataFrame:
    version = col("version")
    return df.filter(version.isin(old_version, new_version)).withColumns(
        {"is_old": version == old_version, "is_new": version == new_version}
    )


def version_differences(
    readings: DataFrame,
    factors: DataFrame,
    old_version: str = PRELIMINARY_VERSION,
    new_version: str = FINAL_VERSION,
) -> DataFrame:
    """Compare two versions' monthly reports for months settled in both, and classify each change."""
    version_filter = col("version").isin(old_version, new_version)
    totals = _with_version_flags(
        aggregate_energy(readings, SERIES_KEY), old_version, new_version
    )
    report = apply_loss_factors(
        totals, compute_meter_factors(factors.filter(version_filter))
    )
    pivoted = report.groupBy(*FOLDER_KEY, "meter_id", "flow").agg(
        *(
            expr(f"max(IF(is_{side}, energy_{kind}, NULL)) AS {side}_{kind}")
            for kind in ("stn", "or")
            for side in ("old", "new")
        )
    )
    # Aggregate `totals` without an extra filter so that both branches reuse one scan and shuffle.
    old_count, new_count = (
        expr(f"count(IF({flag_col} AND flow IS NOT NULL, energy_stn, NULL))")
        for flag_col in ("is_old", "is_new")
    )
    in_both = ((old_count > 0) & (new_count > 0)).alias("in_both")
    common_months = (
        totals.groupBy(*FOLDER_KEY).agg(in_both).filter("in_both").select(*FOLDER_KEY)
    )
    change_kind = (
        when(col("old_stn").isNull(), "added")
        .when(col("new_stn").isNull(), "removed")
        .when(energy.energies_differ(col("old_stn"), col("new_stn")), "readings")
        .when(energy.energies_differ(col("old_or"), col("new_or")), "factor")
        .otherwise("same")
    )
    return attach(
        pivoted.withColumn("change_kind", change_kind), common_months, FOLDER_KEY
    )


def revised_hours(
    readings: DataFrame,
    old_version: str = PRELIMINARY_VERSION,
    new_version: str = FINAL_VERSION,
) -> DataFrame:
    """Return the hours whose published value differs between two versions of the same day.

    Both versions are summed in a single conditional aggregation, which avoids a join.
    """
    day_keys = [*FOLDER_KEY, "meter_id", "flow", "reading_date"]
    return (
        _with_version_flags(
            drop_null_flows(get_usable_readings(readings)), old_version, new_version
        )
        .groupBy(*day_keys)
        .agg(
            (bool_or("is_old") & bool_or("is_new")).alias("in_both"),
            *energy.build_hour_columns("sum(IF(is_old, {hour}, NULL))", prefix="old_"),
            *energy.build_hour_columns("sum(IF(is_new, {hour}, NULL))", prefix="new_"),
        )
        .filter("in_both")
        .select(
            *day_keys,
            energy.unpivot_hours(old_energy="old_{hour}", new_energy="new_{hour}"),
        )
        .filter(energy.energies_differ(col("old_energy"), col("new_energy")))
    )


def rank_versions(readings: DataFrame) -> DataFrame:
    """Rank each month's versions by first publication time, with `version_no` starting at 1.

    Publication time is used because version labels have no inherent order.
    """
    publication_window = Window.partitionBy(*FOLDER_KEY).orderBy(
        "version_published_at", "version"
    )
    return (
        get_usable_readings(readings)
        .groupBy(*SCOPE_KEY)
        .agg(F.min("published_at").alias("version_published_at"))
        .withColumn("version_no", row_number().over(publication_window))
    )


def find_superseding_days(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the days for which `incoming` has a newer version than `stored`, with that version."""
    day_keys = [*FOLDER_KEY, "reading_date"]

    def select_day_versions(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(
            *day_keys,
            "version_published_at",
            "version",
            lit(is_stored).alias("is_stored"),
        ).distinct()

    # Break ties in favour of the stored version so that merges are idempotent.
    latest_version = F.max(struct("version_published_at", "version", "is_stored"))
    return (
        select_day_versions(stored, True)
        .union(select_day_versions(incoming, False))
        .groupBy(*day_keys)
        .agg(latest_version.alias("newest"))
        .filter("NOT newest.is_stored")
        .select(*day_keys, "newest.version")
    )
