"""Maintain a daily consumption table that holds the latest version of each day."""

from pyspark.sql import DataFrame

from gridtally.jobs.warehouse import Warehouse
from gridtally.operators import consumption, versions
from gridtally.operators.joins import attach
from gridtally.schema import SCOPE_KEY
from gridtally.storage import materialize


def build_versioned_calendar(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Build the report calendar for all versions, with their publication time and `version_no`."""
    calendar = consumption.build_report_calendar(readings, factors)
    return attach(calendar, versions.rank_versions(readings), SCOPE_KEY)


def merge_versions(calendar: DataFrame, warehouse: Warehouse) -> None:
    """Merge `build_versioned_calendar` output, with any number of versions, into the stored table.

    A day is overwritten in full, and only by a newer version, so meters missing from that version
    are deleted. Merging the same version again, or an older one, is a no-op.
    """
    table = warehouse.current_daily
    incoming = consumption.calendar_to_daily_report(calendar, "version_published_at")
    existing = table.within(calendar).read()
    updated_days = materialize(
        versions.find_superseding_days(existing, incoming), "superseding-days"
    )
    table.replace(
        attach(incoming, updated_days, updated_days.columns, "left_semi"),
        covered=updated_days.drop("version"),
    )
