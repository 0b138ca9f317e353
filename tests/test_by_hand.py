"""Test tie-breaking and boundary cases of the complex queries against hand-computed rows.

Unless stated otherwise, test data is for May 2021, which starts on a Saturday.
"""

from datetime import date, datetime

import pytest

from gridtally.plans.registry import QUERIES
from tests.builders import (
    make_factor,
    make_raw_file,
    make_reading,
    make_listing_entry,
    write_tables,
)
from tests.comparing import assert_same_rows

NAN = float("nan")


def may_date(day):
    return date(2021, 5, day)


def make_hourly_values(value=1.0, **overrides):
    """Return 24 hourly values set to ``value``, with per-hour overrides such as ``h24=None``."""
    return [overrides.get(f"h{hour}", value) for hour in range(1, 25)]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a function that runs a query on the given tables and checks the selected columns."""

    def assert_query_result(query_name, columns, expected, **tables):
        result = QUERIES[query_name](spark, write_tables(tmp_path, **tables))
        assert_same_rows(result.select(columns.split()), expected)

    return assert_query_result


def test_outages_span_midnight_and_missing_days_within_observed_date_range(expect):
    readings = [
        make_reading(
            "0502",
            "a",
            "I",
            make_hourly_values(h1=None, h5=0.0, h7=None, h23=NAN, h24=None),
        ),
        make_reading("0502", "A", "I", make_hourly_values(None, h7=1.0)),
        make_reading("0504", "a", "I", make_hourly_values(h1=None, h24=None)),
        make_reading("0601", "a"),
        make_reading("0503", "a", None),
    ]
    expected = [
        (may_date(2), 1, may_date(2), 1, 1),
        (may_date(2), 23, may_date(4), 1, 27),
        (may_date(4), 24, may_date(4), 24, 1),
    ]
    columns = "start_date start_hour end_date end_hour run_hours"
    expect("missing_hour_runs", columns, expected, meter_readings=readings)


def test_imputation_falls_back_from_weekday_to_month_to_null(expect):
    values_by_day = {day: make_hourly_values() for day in range(1, 9)}
    values_by_day |= {
        1: make_hourly_values(h1=-3.0),
        2: make_hourly_values(h2=None),
        3: make_hourly_values(h2=8.0),
        8: make_hourly_values(h1=None),
    }
    readings = [
        make_reading(f"050{day}", "a", "I", values)
        for day, values in values_by_day.items()
    ]
    readings += [
        make_reading("0501", "a", "I", [1.0]),
        make_reading("0501", "b", "I", make_hourly_values(h3=None)),
    ]
    expected = [
        (may_date(8), 1, -2.0, "weekday"),
        (may_date(2), 2, 2.0, "month"),
        (may_date(1), 3, None, "none"),
    ]
    columns = "reading_date hour_no estimate basis"
    expect("fill_missing_hours", columns, expected, meter_readings=readings)


def test_outliers_deviate_over_50_percent_from_day_type_median_of_at_least_three_days(
    expect,
):
    weekdays = {3: 4.99, 4: 5.0, 5: 9.0, 6: 11.0, 7: 15.0, 10: 15.01}
    saturdays = {1: 1.0, 8: 100.0}
    sundays = {2: -2.0, 9: -2.0, 16: 0.0}
    energy_by_day = weekdays | saturdays | sundays
    expect(
        "daily_outliers",
        "reading_date day_type typical_energy direction",
        [
            (may_date(3), "weekday", 10.0, "low"),
            (may_date(10), "weekday", 10.0, "high"),
            (may_date(16), "sunday", -2.0, "high"),
        ],
        meter_readings=[
            make_reading(f"05{day:02d}", "a", "I", [energy])
            for day, energy in energy_by_day.items()
        ],
    )


def test_peak_demand_breaks_rounded_ties_by_earliest_hour(expect):
    expect(
        "peak_demand",
        "meter_id peak_energy peak_date peak_hour hours_present mean_energy load_factor",
        [
            ("a", 4.0, may_date(1), 3, 5, 2.0, 0.5),
            ("b", 0.0, may_date(1), 2, 2, -0.5, None),
        ],
        meter_readings=[
            make_reading("0502", "a", "I", [4.0004]),
            make_reading("0501", "a", "I", [0.0, None, 1.9996, 4.0, -2.0]),
            make_reading("0501", "a", "I", [None, None, 2.0]),
            make_reading("0501", "b", "I", [-1.0, 0.0]),
            make_reading("0501", "c", "I", []),
        ],
    )


def test_coincident_peak_is_earliest_hour_with_max_total_import(expect):
    expect(
        "coincident_peak",
        "meter_id peak_date peak_hour peak_total energy peak_share",
        [
            ("a", may_date(1), 2, 8.0, 10.0, 1.25),
            ("b", may_date(1), 2, 8.0, -2.0, -0.25),
            ("idle", may_date(1), 1, 0.0, 0.0, None),
        ],
        meter_readings=[
            make_reading("0501", "a", "I", [1.0, 10.0, 8.0]),
            make_reading("0501", "b", "I", [1.0, -2.0]),
            make_reading("0501", "c", "I", [5.0]),
            make_reading("0502", "a", "I", [8.0004]),
            make_reading("0501", "a", "E", [99.0]),
            make_reading("0501", "idle", "I", 0.0, version="TxR"),
        ],
    )


_MIXED_METERS = {
    "meter_readings": [
        *[make_reading("0501", "twice", "I", [2.0, NAN])] * 2,
        make_reading("0501", "unknown", "I", [5.0, 5.0]),
        make_reading("0501", "zero", "I", [7.0]),
        make_reading("0501", "embedded", "OA", [3.0]),
        make_reading("0501", "mixed", "OA", [8.0]),
        make_reading("0502", "mixed", None, [4.0]),
    ],
    "loss_factors": [
        make_factor("0501", "twice", 9.0),
        *(make_factor("0502", "twice", value) for value in (None, 1.0, 2.0)),
        make_factor("0501", "zero", 0.0),
        make_factor("0501", "embedded", 3.0),
        make_factor("0501", "mixed", 1.0),
        make_factor("0501", "MIXED", 3.0),
    ],
}


def test_hourly_values_are_adjusted_according_to_factor_status(expect):
    expected = [
        *[("twice", "ok", 1.0, None)] * 2,
        ("unknown", "missing", None, None),
        ("zero", "invalid", None, None),
        ("embedded", "exempt", 3.0, None),
        ("mixed", "ambiguous", 2.0, None),
        ("mixed", "ambiguous", 1.0, None),
    ]
    expect(
        "adjust_hourly",
        "meter_id factor_status hour_01 hour_02",
        expected,
        **_MIXED_METERS,
    )


def test_load_curve_counts_distinct_meters_and_includes_all_hours(expect):
    expected = [
        ("I", 1, 16.0, 2.0, 3, 2),
        ("I", 2, 5.0, 0.0, 1, 1),
        ("OA", 1, 11.0, 5.0, 2, 0),
    ]
    expected += [("I", hour, 0.0, 0.0, 0, 0) for hour in range(3, 25)]
    expected += [("OA", hour, 0.0, 0.0, 0, 0) for hour in range(2, 25)]
    columns = "flow hour_no energy_stn energy_or meters unadjusted_meters"
    expect("hourly_load_curve", columns, expected, **_MIXED_METERS)


def test_validity_intervals_span_months_and_recurring_value_starts_new_interval(expect):
    june = {"period": "2021-06"}
    expect(
        "factor_history",
        "from_serial until_period until_serial loss_factor voltage_level snapshots",
        [
            ("0501", "2021-06", "0602", None, "1", 3),
            ("0602", "2021-06", "0603", 2.0, "2", 1),
            ("0603", None, None, None, "1", 1),
        ],
        loss_factors=[
            make_factor("0501", "a", None),
            make_factor("0520", "a", NAN),
            make_factor("0601", "a", None, **june),
            make_factor("0602", "a", 1.0, voltage_level="4", **june),
            *(
                make_factor("0602", "a", 2.0, voltage_level=level, **june)
                for level in (None, "2", "1")
            ),
            make_factor("0603", "a", None, **june),
        ],
    )


def test_factor_conflicts_count_rows_spellings_and_variants(expect):
    expect(
        "factor_conflicts",
        "meter_id row_count spellings variants least_factor greatest_factor",
        [("a", 5, 2, 3, 1.0, 2.0), ("b", 2, 1, 1, None, None)],
        loss_factors=[
            *(make_factor("0501", code, 1.0) for code in "aaA"),
            make_factor("0501", "a", 1.0, importer=None),
            make_factor("0501", "A", 2.0),
            *(make_factor("0501", "b", value) for value in (None, NAN)),
            *(make_factor(serial, "c", 1.0) for serial in ("0501", "0502")),
            *[make_factor("0501", None, 1.0)] * 2,
        ],
    )


def test_factor_in_force_is_latest_valid_with_fallback_to_earliest(expect):
    snapshots = [
        ("0502", 1.0),
        ("0502", 2.0),
        ("0503", 0.0),
        ("0504", 4.0),
        ("0509", 8.0),
    ]
    expect(
        "factor_in_force_impact",
        "meter_id energy_or energy_in_force factors_used",
        [("a", 4.0, 4.0 + 4.0 + 4.0 + 2.0, 2)],
        meter_readings=[
            make_reading(f"050{day}", code, "I", [8.0])
            for day in "1234"
            for code in "ab"
        ],
        loss_factors=[make_factor(serial, "a", value) for serial, value in snapshots],
    )


def test_forward_fill_uses_only_earlier_valid_factors_of_same_version(expect):
    expect(
        "factor_carry_forward",
        "meter_id factor_status source_period carried_factor estimated_or",
        [("a", "invalid", "2020-12", 2.0, 12.0), ("b", "missing", None, None, None)],
        meter_readings=[make_reading("0501", code) for code in "abc"],
        loss_factors=[
            make_factor("0501", "a", None),
            make_factor("0401", "a", 0.0, period="2021-04"),
            *(make_factor("0301", code, 1.5, period="2021-03") for code in "aA"),
            make_factor("1201", "A", 2.0, period="2020-12"),
            make_factor("1101", "a", 4.0, period="2020-11"),
            make_factor("0601", "b", 2.0, period="2021-06"),
            make_factor("0401", "b", 2.0, period="2021-04", version="TxR"),
            make_factor("0401", "b", 2.0, period="2021-04", agent="PEER"),
            make_factor("0501", "c", 2.0),
        ],
    )


def test_serial_gaps_include_first_and_last_day_of_leap_month(expect):
    serials = [
        "0202",
        "0202",
        "0203",
        "0206",
        "0228",
        "0204_b",
        "02r05",
        "0301",
        "0230",
    ]
    listing = [
        make_listing_entry(f"aenc{serial}.TxF", period="2024-02") for serial in serials
    ]
    listing += [make_listing_entry(f"full05{day:02d}.TxF") for day in range(1, 32)]
    gaps = [(1, 1, 1), (4, 5, 2), (7, 27, 21), (29, 29, 1)]
    expected = [
        (date(2024, 2, first), date(2024, 2, last), days) for first, last, days in gaps
    ]
    expect(
        "serial_gaps", "first_day last_day missing_days", expected, file_listing=listing
    )


def test_publication_delay_uses_calendar_days_and_ties_are_not_out_of_order(expect):
    publications = [(1, 8, 0), (1, 30, 0), (2, 5, 23), (3, 5, 23), (7, 6, 0)]
    listing = [
        make_listing_entry(f"aenc050{serial_day}.TxF", datetime(2021, 5, *published_at))
        for serial_day, *published_at in publications
    ]
    expect(
        "publication_delay",
        "family files median_days p95_days max_days out_of_order",
        [("aenc", 4, 2, 7, 7, 1)],
        file_listing=[
            *listing,
            make_listing_entry("aenc0231.TxF"),
            make_listing_entry("precio0501.TxF"),
        ],
    )


def test_meter_churn_reports_min_other_agent_from_relevant_month(expect):
    meters_by_agent_period = {
        ("A", "2020-12"): ["stays", "sold", "closed"],
        ("A", "2021-01"): ["STAYS", "stays "],
        ("B", "2020-12"): ["own"],
        ("B", "2021-01"): ["own", "sold"],
        ("C", "2021-01"): ["sold"],
        ("B", "2021-03"): ["after a gap"],
    }
    expect(
        "meter_churn",
        "agent period meter_id movement other_agent",
        [
            ("A", "2021-01", "sold", "lost", "B"),
            ("A", "2021-01", "closed", "lost", None),
            ("A", "2021-01", "stays ", "gained", None),
            ("B", "2021-01", "sold", "gained", "A"),
        ],
        meter_readings=[
            make_reading(f"{period[-2:]}01", code, None, agent=agent, period=period)
            for (agent, period), codes in meters_by_agent_period.items()
            for code in codes
        ],
    )


def test_month_over_month_compares_daily_averages_of_consecutive_months_only(expect):
    daily_values_by_period = {
        "2020-11": [0.001],
        "2020-12": [1.0, 3.0],
        "2021-01": [3.0],
        "2021-03": [5.0],
    }
    expect(
        "month_over_month",
        "period days_present previous_or previous_days daily_ratio",
        [
            ("2020-11", 1, None, None, None),
            ("2020-12", 2, 0.001, 1, None),
            ("2021-01", 1, 4.0, 2, 1.5),
            ("2021-03", 1, None, None, None),
        ],
        meter_readings=[
            make_reading(f"{period[-2:]}0{day}", "a", "OA", [value], period=period)
            for period, values in daily_values_by_period.items()
            for day, value in enumerate(values, 1)
        ],
    )


def test_version_differences_prioritize_reading_changes_over_factor_changes(expect):
    old_values = {
        "removed": 2.0,
        "both": 2.0,
        "close": 2.0,
        "factor": 2.0,
        "lost factor": 2.0,
    }
    new_values = {
        "added": 2.0,
        "both": 2.002,
        "close": 2.0009,
        "factor": 2.0,
        "lost factor": 2.0,
    }
    readings = [
        make_reading("0501", code, "I", [value], version="TxR")
        for code, value in old_values.items()
    ]
    readings += [
        make_reading("0501", code, "I", [value]) for code, value in new_values.items()
    ]
    factors = [make_factor("0501", code, 1.0, version="TxR") for code in old_values]
    factors += [
        make_factor("0501", *args)
        for args in [("both", 2.0), ("close", 1.0), ("factor", 2.0)]
    ]
    change_kinds = {
        "added": "added",
        "removed": "removed",
        "both": "readings",
        "close": "same",
    }
    expect(
        "version_differences",
        "meter_id change_kind",
        [*change_kinds.items(), ("factor", "factor"), ("lost factor", "factor")],
        meter_readings=[
            *readings,
            make_reading("0501", "one version only", agent="PEER"),
        ],
        loss_factors=factors,
    )


def test_file_diff_compares_record_multisets_by_column_name_and_string_value(expect):
    contents_by_filename = {
        "x01.TxR": "A;B\n1;NA\n1;NA\n1;NA\n2;1.0\n3;4;5",
        "x01.TxF": 'B;A;C\r\n;"1"\r\nnull;1;\r\n1.00;2',
        "x02.TxR": "",
        "x02.TxF": "",
        "x03.TxF": "A\n1",
    }
    expect(
        "file_version_diff",
        "serial common only_old only_new same_bytes",
        [("01", 2, 2, 1, False), ("02", 0, 0, 0, True)],
        raw_files=[make_raw_file(*file) for file in contents_by_filename.items()],
    )


def test_header_drift_breaks_frequency_ties_lexicographically(expect):
    file_contents = ["B;A\n1;2", "B;A", "A;B\r\n", "\nA;B", '"A";D;C;A', ""]
    expect(
        "header_drift",
        "header_line files is_usual added dropped reordered",
        [
            ("A;B", 2, True, [], [], False),
            ("B;A", 2, False, [], [], True),
            ('"A";D;C;A', 1, False, ["C", "D"], ["B"], False),
        ],
        raw_files=[
            make_raw_file(f"x0{i}.TxF", text) for i, text in enumerate(file_contents)
        ],
    )
