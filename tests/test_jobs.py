"""Tests for reruns, refreshes, merges and restarts of the jobs that write reports."""

import json
from contextlib import closing
from datetime import date, datetime

from pyspark.sql.functions import udf

from gridtally.jobs import backfill, current_version, factor_state
from gridtally.operators import consumption
from tests.builders import list_parquet_files, make_factor, make_reading
from tests.comparing import assert_same_rows

LATE_TIMESTAMP = datetime(2021, 7, 1)


def test_backfill_skips_completed_periods_and_overwrites_partial_period(
    frames, warehouse
):
    readings_df = frames.readings(
        [make_reading("0501", "a"), make_reading("0601", "a", period="2021-06")]
    )
    factors_df = frames.factors([make_factor("0501", "a", 2.0)])
    with closing(
        backfill.iter_backfill_steps(readings_df, factors_df, warehouse)
    ) as steps:
        assert [next(steps) for _ in range(3)][-1] == ("2021-06", "daily")
    assert_same_rows(warehouse.finished_periods.read(), [("2021-05", 1)])
    completed_files = list_parquet_files(f"{warehouse.daily.path}/period=2021-05")

    assert backfill.backfill(readings_df, factors_df, warehouse) == ["2021-06"]
    assert backfill.backfill(readings_df, factors_df, warehouse) == []

    assert (
        list_parquet_files(f"{warehouse.daily.path}/period=2021-05") == completed_files
    )
    expected_daily_df = consumption.build_daily_report(readings_df, factors_df)
    assert_same_rows(warehouse.daily.read(), expected_daily_df)
    assert_same_rows(
        warehouse.monthly.read(),
        consumption.build_monthly_report(readings_df, factors_df),
    )


def test_backfill_reads_each_input_row_once(spark, frames, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row() -> bool:
        rows_read.add(1)
        return True

    count_row_udf = udf(count_row, "boolean").asNondeterministic()
    periods = ["2021-05", "2021-06", "2021-07"]
    readings_df = frames.readings(
        make_reading("0501", "a", period=period) for period in periods
    )
    factors_df = frames.factors(
        make_factor("0501", "a", 2.0, period=period) for period in periods
    )
    input_dfs = readings_df.filter(count_row_udf()), factors_df.filter(count_row_udf())
    assert backfill.backfill(*input_dfs, warehouse) == periods
    assert rows_read.value == 6
    assert_same_rows(warehouse.monthly.read().select("energy_or"), [(12.0,)] * 3)


def test_backfill_matches_reports_for_edge_case_rows(frames, warehouse):
    assert backfill.backfill(frames.readings([]), frames.factors([]), warehouse) == []
    # The malformed periods are synthetic test data.
    periods = ["2021", "2021-05", "2021-0[5]*/%ñ"]
    readings = [
        make_reading("0501", "a", period=period) for period in (*periods, None, "")
    ] * 2
    readings += [
        make_reading("0501", ""),
        make_reading("0501", None),
        make_reading("0601", "A", "I", []),
    ]
    readings += [
        make_reading("0501", "mixed", "OA"),
        make_reading("0502", "mixed", None),
    ]
    readings += [
        make_reading("0601", "a", None, period="2021-06"),
        make_reading("0231", "a", period="2021-07"),
    ]
    factors = [
        make_factor("0501", "a", 2.0, period=period)
        for period in (*periods[1:], "2021-08", None)
    ]
    factors += [make_factor("0501", "mixed", 4.0), make_factor("0501", None, 9.0)]
    factors += [make_factor("0501", "a", 9.0, period="x" * 300)]
    input_dfs = frames.readings(readings), frames.factors(factors * 2)

    assert backfill.backfill(*input_dfs, warehouse) == periods
    assert_same_rows(warehouse.daily.read(), consumption.build_daily_report(*input_dfs))
    assert_same_rows(
        warehouse.monthly.read(), consumption.build_monthly_report(*input_dfs)
    )


def test_merge_overwrites_day_only_with_newer_version(frames, warehouse):
    old_version = {"version": "TxR"}
    new_version = {"version": "TxF", "published_at": LATE_TIMESTAMP}
    readings = [
        make_reading("0501", "updated", "OA", **old_version),
        make_reading("0501", "deleted", "OA", **old_version),
        make_reading("0502", "kept", "OA", **old_version),
        make_reading("0501", "updated", "OA", 2.0, **new_version),
        make_reading("0501", "inserted", "OA", **new_version),
    ]
    calendar_df = current_version.build_versioned_calendar(
        frames.readings(readings), frames.factors([])
    )

    def merge_and_list_files(version):
        current_version.merge_versions(
            calendar_df.filter(calendar_df.version == version), warehouse
        )
        return list_parquet_files(warehouse.current_daily.path)

    merge_and_list_files("TxR")
    assert (
        merge_and_list_files("TxF")
        == merge_and_list_files("TxF")
        == merge_and_list_files("TxR")
    )
    assert_same_rows(
        warehouse.current_daily.read().select(
            "meter_id", "reading_date", "version", "energy_or"
        ),
        [
            ("updated", date(2021, 5, 1), "TxF", 48.0),
            ("inserted", date(2021, 5, 1), "TxF", 24.0),
            ("kept", date(2021, 5, 2), "TxR", 24.0),
        ],
    )


def test_upsert_retains_missing_keys_and_ignores_stale_snapshots(frames, warehouse):
    def upsert_snapshot(serial, **factors):
        snapshot_df = frames.factors(
            make_factor(serial, code, value) for code, value in factors.items()
        )
        state_rows = factor_state.upsert_snapshots(snapshot_df, warehouse).collect()
        return {row.meter_code: (row.loss_factor, row.outcome) for row in state_rows}

    upsert_snapshot("0502", a=1.0, b=1.0, c=1.0)
    assert upsert_snapshot("0503", a=None, b=1.0, d=2.0) == {
        "a": (None, "updated"),
        "b": (1.0, "unchanged"),
        "c": (1.0, "kept"),
        "d": (2.0, "inserted"),
    }
    assert upsert_snapshot("0503", a=None, b=1.0, d=2.0)["a"] == (None, "unchanged")
    assert upsert_snapshot("0501", a=9.0)["a"] == (None, "kept")
