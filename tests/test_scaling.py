"""Tests for physical plan properties that determine how queries scale on large, skewed data."""

import random
import re
from itertools import combinations_with_replacement, product

import pytest

from gridtally.operators import consumption, demand, outages, repeats, trading
from gridtally.operators.factors import (
    factor_conflicts,
    compute_meter_factors,
    prune_superseded_factors,
)
from gridtally.operators.joins import build_key_filter
from gridtally.operators.quality import find_duplicate_readings
from gridtally.plans.registry import QUERIES
from gridtally.selection import Selection
from gridtally.sources.publications import PublicationTables
from gridtally.sources.tables import read_readings_and_factors
from tests.builders import make_factor, make_reading
from tests.comparing import assert_same_rows


@pytest.fixture
def final_plan(settings):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def get_final_plan(df) -> str:
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )

    return get_final_plan


@pytest.mark.parametrize(
    "name, scans",
    [
        ("sort_monthly", 2),
        ("top_meters", 2),
        ("factor_coverage", 2),
        ("version_differences", 2),
        ("file_version_diff", 1),
        ("latest_factors", 1),
        ("factor_conflicts", 1),
        ("hourly_load_curve", 2),
        ("revised_hours", 1),
        ("missing_hour_runs", 1),
        ("stuck_meter_runs", 1),
        ("daily_consumption_forecast", 1),
        ("serial_gaps", 1),
        ("scan_family", 1),
        ("infer_column_types", 1),
    ],
)
def test_inputs_are_scanned_once_without_python_udfs(
    spark, market_dir, final_plan, name, scans
):
    plan = final_plan(QUERIES[name](spark, market_dir))
    assert plan.count("FileScan") == scans
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["infer_column_types", "union_by_name", "file_version_diff"]
)
def test_content_is_decoded_once(spark, market_dir, final_plan, name):
    assert final_plan(QUERIES[name](spark, market_dir)).count("ISO-8859-1") == 1


def test_selections_are_pushed_down_to_parquet_scans(spark, market_dir, final_plan):
    source = PublicationTables(spark, market_dir)
    plan = final_plan(source.files(Selection(["QOZ00"], ["2024-01"], families=["res"])))
    assert "StringStartsWith(path,QOZ00/SIC/COMERCIA/2024-01/res)" in plan
    plan = final_plan(source.files(Selection(None, ["2024-01"], ["TxF"], ["res"])))
    assert (
        "StringContains(path,/2024-01/res)" in plan
        and "StringEndsWith(path,.TxF)" in plan
    )
    assert "StringStartsWith(path," in final_plan(
        QUERIES["filter_period"](spark, market_dir)
    )
    reports_plan = final_plan(QUERIES["requested_reports"](spark, market_dir))
    assert len(re.findall(r"PushedFilters: \[[^\n]*In\(agent", reports_plan)) == 2
    assert "meter_name" not in reports_plan and "importer" not in reports_plan


def test_large_selections_are_pushed_down_and_exact(spark, market_dir, final_plan):
    source = PublicationTables(spark, market_dir)
    selected_df = source.names(Selection(["QOZ00", *(f"QOZ{i}x" for i in range(300))]))
    assert 0 < final_plan(selected_df).count("StringStartsWith(path,QOZ") <= 50
    assert_same_rows(selected_df, source.names().filter("agent = 'QOZ00'"))


def test_factor_conflicts_plan_has_no_join(spark, market_dir, final_plan):
    assert "Join" not in final_plan(QUERIES["factor_conflicts"](spark, market_dir))


def assert_grouped_in_tasks(plan: str, num_partitions: int) -> None:
    """Assert all hash shuffles use `num_partitions`, with no aggregate or sort before the first."""
    assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)) == {
        str(num_partitions)
    }
    assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])


def test_factor_conflicts_partitions_scale_with_row_count(
    spark, frames, final_plan, monkeypatch
):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    unique_rows = [
        make_factor("0501", f"m{i}", 1.0) for i in range(10 * num_partitions - 4)
    ]
    leading_rows = [make_factor("0501", "a", 0.0), make_factor("0501", "A", None)]
    trailing_rows = [make_factor("0501", "a", -0.0), make_factor("0501", "a", 2.0)]
    conflicts_df = factor_conflicts(
        frames.factors(leading_rows + unique_rows + trailing_rows)
    )
    assert_grouped_in_tasks(final_plan(conflicts_df), num_partitions)
    counts_df = conflicts_df.select("meter_id", "row_count", "spellings", "variants")
    assert_same_rows(counts_df, [("a", 4, 2, 3)])


def test_duplicate_readings_partitions_scale_with_row_count(
    spark, frames, final_plan, monkeypatch
):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    unique_rows = [
        make_reading("0501", f"m{i}") for i in range(10 * num_partitions - 3)
    ]
    rows = [
        make_reading("0501", "a"),
        *unique_rows,
        make_reading("0501", "A"),
        make_reading("0501", "a", "I", 2.0),
    ]
    duplicates_df = find_duplicate_readings(frames.readings(rows))
    assert_grouped_in_tasks(final_plan(duplicates_df), num_partitions)
    assert_same_rows(
        duplicates_df.select(
            "meter_id", "row_count", "distinct_curves", "energy_stn", "energy_once"
        ),
        [("a", 3, 2, 96.0, 72.0)],
    )


def test_daily_factors_are_pruned_without_a_sort(frames, final_plan):
    daily_factors_df = frames.factors(
        make_factor(f"05{day:02d}", "a", 32.0 - day) for day in range(1, 32)
    )
    pruned_df = prune_superseded_factors(daily_factors_df)
    assert "Sort" not in final_plan(pruned_df)
    assert_same_rows(pruned_df.select("serial", "loss_factor"), [("0531", 1.0)])


def test_pruning_preserves_the_meter_factor_for_any_pair_of_rows(frames):
    # The malformed serials are synthetic test data.
    serials = [
        None,
        "",
        "5",
        "05",
        "0500",
        "0509",
        "0510",
        "0532",
        "0601",
        "0510_b",
        "05ñ10",
    ]
    rows = product(serials, [None, float("nan"), -1.0, 2.0])
    factors_df = frames.factors(
        make_factor(serial, f"m{i}", value)
        for i, pair in enumerate(combinations_with_replacement(rows, 2))
        for serial, value in pair
    )
    assert_same_rows(
        compute_meter_factors(prune_superseded_factors(factors_df)),
        compute_meter_factors(factors_df),
    )


def test_load_curve_shuffles_hourly_readings_once(spark, market_dir, final_plan):
    plan = final_plan(QUERIES["hourly_load_curve"](spark, market_dir))
    readings_plan, _, factors_plan = plan.partition("meter_readings.parquet")
    assert readings_plan.count("Exchange") == 1
    assert factors_plan.index("Generate") < factors_plan.index(
        "Exchange"
    ), "spread, then unpacked"
    assert not re.search("Join|Window|Sort", plan)


def test_load_curve_partitions_scale_with_row_count(
    spark, frames, final_plan, monkeypatch
):
    monkeypatch.setattr(demand, "READINGS_PER_TASK", 10)
    num_partitions = 2 * spark.sparkContext.defaultParallelism + 9
    rows = [
        make_reading("0501", "a", agent=f"A{i}") for i in range(10 * num_partitions)
    ]
    curves_df = demand.hourly_load_curve(frames.readings(rows), frames.factors([]))
    assert (
        re.findall(r"Exchange \w+\(.*, (\d+)\), ", final_plan(curves_df))
        == [str(num_partitions)] * 2
    )


@pytest.mark.parametrize("copies, crowded", [(2, False), (50, True)])
def test_load_curve_handles_edge_cases_with_and_without_skew(
    frames, final_plan, monkeypatch, copies, crowded
):
    monkeypatch.setattr(demand, "READINGS_PER_TASK", 100)
    readings = [
        *[make_reading("0501", "a", "I", [2.0, float("nan")])] * copies,
        make_reading("0501", "A", "I", [None, 4.0]),
        make_reading("0501", "", "I", [1.0]),
        make_reading("0501", None),
        make_reading("0231", "a"),
        make_reading("0502", "a", "I", []),
        make_reading("0601", "a", "I", [6.0]),
        make_reading("0501", "mixed", "OA", [8.0]),
        make_reading("0602", "mixed", None),
        *[make_reading("0501", "a", "E", [1.0], version=None)] * copies,
    ]
    factors = [make_factor("0501", "a", 2.0), make_factor("0501", "mixed", 4.0)] * 2
    factors += [
        make_factor("0501", None, 9.0),
        make_factor("0501", "a", 9.0, version=None),
    ]
    curves_df = demand.hourly_load_curve(
        frames.readings(readings), frames.factors(factors)
    )

    rows = curves_df.collect()
    assert len(rows) == 5 * 24
    assert_same_rows(
        [(row.flow, str(row.reading_date), *row[5:]) for row in rows if row.meters],
        [
            ("I", "2021-05-01", 1, 2.0 * copies + 1, 1.0 * copies, 2, 1),
            ("I", "2021-05-01", 2, 4.0, 2.0, 1, 0),
            ("I", "2021-06-01", 1, 6.0, 3.0, 1, 0),
            ("OA", "2021-05-01", 1, 8.0, 2.0, 1, 0),
            ("E", "2021-05-01", 1, 1.0 * copies, 0.0, 1, 1),
        ],
    )
    # Readings are pre-aggregated before the shuffle only for skewed curves.
    assert (
        bool(re.search("Exchange .*meter_id.*reading_date", final_plan(curves_df)))
        == crowded
    )


def test_load_curve_is_empty_without_valid_readings(frames):
    for rows in ([], [make_reading("0501", None), make_reading("0501", "a", None)]):
        assert demand.hourly_load_curve(
            frames.readings(rows), frames.factors([])
        ).isEmpty()


def test_top_meters_limit_is_applied_before_the_shuffle(spark, market_dir, final_plan):
    plan = final_plan(QUERIES["top_meters"](spark, market_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_hot_meter_key_triggers_skew_join(spark, frames, settings, final_plan):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    skewed_df = frames.readings([make_reading("0501", "hot")]).selectExpr(
        "*", "explode(sequence(1, 20000)) AS copy"
    )
    adjusted_df = consumption.adjust_hourly(
        skewed_df.repartition(8), frames.factors([make_factor("0501", "hot", 2.0)])
    )
    assert "skew=true" in final_plan(adjusted_df)


def test_key_filter_returns_same_rows_above_and_below_inline_limit(frames):
    schema = "a string, b string"
    df = frames.rows(
        schema, [("1", "x"), ("1", "y"), ("2", "x"), ("2", "y"), (None, "x")]
    )
    keys_df = frames.rows(schema, [("1", "x"), ("2", "y"), ("2", "y"), (None, "x")])
    for max_inline_keys in (1, 10):
        assert_same_rows(
            build_key_filter(keys_df, max_inline_keys)(df), [("1", "x"), ("2", "y")]
        )


def test_trading_groups_handle_long_chain_and_star_graphs(frames):
    chain = [f"c{i:03d}" for i in range(300)]
    random.Random(1).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *(("hub", f"s{i}") for i in range(150))]
    factors_df = frames.factors(
        make_factor("0501", "m", 1.0, importer=a, exporter=b) for a, b in edges
    )
    groups_df = (
        trading.find_trading_groups(factors_df)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert_same_rows(groups_df, [("c000", 300, 300), ("hub", 151, 151)])


def test_short_intraday_stuck_runs_are_not_pruned(frames):
    hourly_values = [
        1.0,
        2.0,
        2.0,
        2.0,
        3.0,
        3.0,
        None,
        3.0,
        *map(float, range(4, 18)),
        0.0,
        0.0,
    ]
    readings_df = frames.readings(
        [
            make_reading("0501", "a", "I", hourly_values),
            make_reading("0502", "a", "I", [0.0]),
        ]
    )
    runs_df = outages.stuck_meter_runs(readings_df, min_hours=3)
    assert_same_rows(
        runs_df.select("start_hour", "run_hours", "energy"), [(2, 3, 2.0), (23, 3, 0.0)]
    )
