"""Tests for the consumption report rules, using a hand-computed golden month and generated data."""

from collections import defaultdict

import hypothesis
from hypothesis import strategies as st
from gridtally.operators import consumption
from gridtally.operators.factors import detect_factor_changes, latest_factors
from gridtally.plans import reports
from gridtally.schema import (
    FACTOR_ATTRIBUTES,
    SERIES_KEY,
    SERIES_DAY_KEY,
    METER_CODE_KEY,
)
from gridtally.selection import Selection
from gridtally.sources import tables
from tests import golden_month as golden
from tests.builders import make_factor, make_reading
from tests.comparing import assert_same_rows


def test_monthly_report_matches_golden_month(frames):
    report_df = consumption.build_monthly_report(
        frames.readings(golden.READINGS), frames.factors(golden.FACTORS)
    )
    assert_same_rows(
        report_df.select(golden.MONTHLY_COLUMNS), golden.EXPECTED_MONTHLY_ROWS
    )


def test_detects_updates_and_inserts_in_second_snapshot(frames):
    changes_df = detect_factor_changes(frames.factors(golden.FACTORS)).filter(
        "serial = '0502'"
    )
    assert_same_rows(
        changes_df.select("meter_code", "change_kind"),
        [
            ("FrtA", "update"),
            ("FrtG", "update"),
            ("FrtE", "insert"),
            ("FRTH", "insert"),
        ],
    )


def test_replaying_changes_reproduces_latest_factors(spark, awkward_dir):
    factors_df = tables.loss_factors(spark, awkward_dir)
    changes = (
        detect_factor_changes(factors_df)
        .sort("serial")
        .select(*METER_CODE_KEY, *FACTOR_ATTRIBUTES)
        .collect()
    )
    latest_by_key = {change[: len(METER_CODE_KEY)]: change for change in changes}
    assert_same_rows(latest_factors(factors_df).drop("serial"), latest_by_key.values())


def test_daily_totals_match_monthly_report_regardless_of_partitioning(
    spark, awkward_dir
):
    readings_df, factors_df = tables.read_readings_and_factors(spark, awkward_dir)
    daily_df = consumption.build_daily_report(
        readings_df.repartition(7), factors_df.repartition(5)
    )
    totals_df = daily_df.groupBy(*SERIES_KEY).sum("energy_or", "energy_stn")
    assert_same_rows(
        totals_df,
        consumption.build_monthly_report(readings_df, factors_df).drop("factor_status"),
    )


def test_filtering_inputs_by_scope_matches_filtering_report(spark, awkward_dir):
    input_dfs = tables.read_readings_and_factors(spark, awkward_dir)
    scope = Selection(["A1"], ["2024-01"], ["TxF"])
    scoped_rows = consumption.build_monthly_report(
        *map(scope.apply, input_dfs)
    ).collect()
    assert scoped_rows
    assert_same_rows(
        scope.apply(consumption.build_monthly_report(*input_dfs)), scoped_rows
    )


def test_sorted_reports_are_ordered_by_key(spark, awkward_dir):
    for query, sort_keys in [
        (reports.sort_monthly, SERIES_KEY),
        (reports.sort_daily, SERIES_DAY_KEY),
    ]:
        key_values = [
            row[: len(sort_keys)] for row in query(spark, awkward_dir).collect()
        ]
        assert key_values == sorted(key_values)


_SERIALS = st.sampled_from(["0501", "0502", "0503"])
_CODES = st.sampled_from(["a", "A", "b", "c"])
_READINGS = st.lists(
    st.tuples(_SERIALS, _CODES, st.sampled_from(["I", "OA", None]), st.integers(-2, 9)),
    min_size=1,
)
_SNAPSHOTS = st.dictionaries(
    st.tuples(_SERIALS, _CODES), st.sampled_from([0.0, 1.0, 1.25, 2.0])
)


@hypothesis.settings(max_examples=12, deadline=None, derandomize=True, database=None)
@hypothesis.given(readings=_READINGS, snapshots=_SNAPSHOTS)
def test_monthly_report_matches_reference_implementation(frames, readings, snapshots):
    latest_factors = {code: value for (_, code), value in sorted(snapshots.items())}
    totals = defaultdict(float)
    for _, code, flow, hourly_energy in readings:
        totals[code.lower(), flow] += 24 * hourly_energy

    def apply_loss_factor(meter_id, total):
        if all(flow == "OA" for other_id, flow in totals if other_id == meter_id):
            return total
        divisor = sum(
            value for code, value in latest_factors.items() if code.lower() == meter_id
        )
        return total / divisor if divisor else None

    report_df = consumption.build_monthly_report(
        frames.readings(make_reading(*row) for row in readings),
        frames.factors(make_factor(*key, value) for key, value in snapshots.items()),
    )
    assert_same_rows(
        report_df.select("meter_id", "flow", "energy_or"),
        [
            (meter_id, flow, apply_loss_factor(meter_id, total))
            for (meter_id, flow), total in totals.items()
            if flow
        ],
    )
