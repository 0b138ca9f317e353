"""Tests for models and approximate queries, validated against brute force or held-out data."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from gridtally.jobs.segments import segment_meters
from gridtally.models import forecast, inspection, neighbours, revision, shapes, voltage
from gridtally.plans import estimates, market, sql
from gridtally.schema import HOURS
from gridtally.sources import tables
from tests.builders import make_factor, make_reading
from tests.comparing import assert_same_rows, run_sql

FIRST_DAY = date(2024, 2, 23)
SHAPE_SCHEMA = "agent string, meter_id string, shape array<double>"


@pytest.fixture(params=["market_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_duckdb(select_sql: str, shared_table: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query against one of the shared SQL tables, exposed as the CTE `t`."""
    columns, rows = run_sql(
        f"WITH t AS ({sql.build_statement(shared_table)}) {select_sql}", data_dir
    )
    return pd.DataFrame(rows, columns=columns)


def collect_to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_approx_distinct_meters_within_five_percent(spark, data_dir):
    join_keys = ["version", "period", "reading_date"]
    expected = query_duckdb(
        "SELECT version, period, reading_date, count(*) n, count(DISTINCT meter_id) distinct_n "
        "FROM t GROUP BY version, ROLLUP (period, reading_date)",
        "readings",
        data_dir,
    )
    joined = collect_to_pandas(market.approx_distinct_meters(spark, data_dir)).merge(
        expected, "outer", join_keys
    )
    assert len(joined) == len(expected)
    assert (joined.reading_rows == joined.n).all()
    assert ((joined.meters - joined.distinct_n).abs() <= 0.05 * joined.distinct_n).all()
    expected_null_counts = joined.grain.map({"day": 0, "period": 1, "version": 2})
    assert (expected_null_counts == joined.isna().sum(axis=1)).all()


def test_approx_hourly_quantiles_within_half_percent_rank_error(spark, data_dir):
    expected = query_duckdb(
        "SELECT period, version, flow, hour_no, list(energy) energies FROM t "
        "WHERE flow IS NOT NULL AND energy IS NOT NULL GROUP BY ALL",
        "hour_cells",
        data_dir,
    )
    joined = collect_to_pandas(market.approx_hourly_quantiles(spark, data_dir)).merge(
        expected, "outer"
    )
    assert len(joined) == len(expected)
    for row in joined.itertuples():
        energies = np.array(row.energies)
        assert row.samples == len(energies)
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert (energies < estimate).sum() <= (quantile + 0.005) * row.samples + 1
            assert (energies <= estimate).sum() >= (quantile - 0.005) * row.samples - 1


def check_neighbour_distance_ratios(
    points: pd.DataFrame, neighbour_pairs: pd.DataFrame
) -> np.ndarray:
    """Validate neighbour pairs and return each distance divided by the exact k-NN distance at that rank."""
    matrix = np.stack(points["shape"])
    meter_ids = points.meter_id.to_numpy(str)
    index_by_key = {
        key: index for index, key in enumerate(zip(points.agent, points.meter_id))
    }
    neighbours_by_point = [{} for _ in index_by_key]
    for row in neighbour_pairs.itertuples():
        neighbour_idx = index_by_key[row.similar_agent, row.similar_meter_id]
        neighbours_by_point[index_by_key[row.agent, row.meter_id]][neighbour_idx] = (
            row.place,
            row.distance,
        )
    assert sum(map(len, neighbours_by_point)) == len(neighbour_pairs)

    ratios = []
    for point_idx, matches in enumerate(neighbours_by_point):
        distances = np.linalg.norm(matrix - matrix[point_idx], axis=1)
        nearest_distances = np.sort(distances[meter_ids != meter_ids[point_idx]])[:5]
        assert sorted(rank for rank, _ in matches.values()) == list(
            range(1, len(nearest_distances) + 1)
        )
        for neighbour_idx, (rank, distance) in matches.items():
            assert (
                meter_ids[neighbour_idx] != meter_ids[point_idx]
                and abs(distance - distances[neighbour_idx]) < 1e-12
            )
            ratios.append((distance + 1e-9) / (nearest_distances[rank - 1] + 1e-9))
    return np.array(ratios)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_similar_meters_approximate_exact_nearest_neighbours(spark, market_dir, scale):
    data_dir = str(Path(market_dir).with_name(scale))
    points = query_duckdb("FROM t", "load_shapes", data_dir)
    ratios = check_neighbour_distance_ratios(
        points, collect_to_pandas(estimates.similar_meters(spark, data_dir))
    )
    assert (ratios <= 1.2).mean() >= 0.99


def test_similar_meters_are_exact_when_all_points_fit_in_one_leaf(spark, data_dir):
    points = query_duckdb("FROM t", "load_shapes", data_dir)
    pairs_df = estimates.similar_meters(spark, data_dir, trees=1, leaf_size=2048)
    assert check_neighbour_distance_ratios(
        points, collect_to_pandas(pairs_df)
    ) == pytest.approx(1)


def test_split_leaves_find_close_neighbours_with_duplicate_shapes(frames):
    rng = np.random.default_rng(1)
    matrix = rng.random((4, 24))[rng.integers(4, size=3000)] + rng.normal(
        0, 0.02, (3000, 24)
    )
    matrix[:1000] = matrix[0]
    rows = [
        (f"a{n % 2}", f"m{n // 2}", shape) for n, shape in enumerate(matrix.tolist())
    ]
    points_df = frames.rows(SHAPE_SCHEMA, rows)
    pairs = collect_to_pandas(neighbours.find_similar_meters(points_df, leaf_size=200))
    assert (
        check_neighbour_distance_ratios(collect_to_pandas(points_df), pairs) <= 1.2
    ).mean() >= 0.95


def test_finds_neighbours_when_one_meter_id_fills_a_leaf(frames):
    rows = [(f"a{n}", "shared", [n / 1000] * 24) for n in range(40)]
    rows += [("a0", "far", [9.0] * 24), ("a1", "far", [9.5] * 24)]
    points_df = frames.rows(SHAPE_SCHEMA, rows)
    pairs = collect_to_pandas(neighbours.find_similar_meters(points_df, leaf_size=16))
    assert (
        len(check_neighbour_distance_ratios(collect_to_pandas(points_df), pairs))
        == 40 * 2 + 2 * 5
    )


def test_clusters_explain_most_load_shape_variance(spark, market_dir, warehouse):
    expected = query_duckdb("FROM t", "load_shapes", market_dir)
    segments_df = segment_meters(tables.meter_readings(spark, market_dir), warehouse)
    joined = collect_to_pandas(segments_df).merge(
        expected, "outer", ["agent", "meter_id"]
    )
    matrix = pd.DataFrame(np.stack(joined["shape"]))
    by_cluster = matrix.groupby(joined.cluster_id)

    assert joined.cluster_id.between(0, 5).all()
    assert np.allclose(joined.day_energy_x, joined.day_energy_y)
    residuals = matrix - by_cluster.transform("mean")
    assert np.allclose(joined.distance, np.linalg.norm(residuals, axis=1))
    assert (joined.distance**2).sum() <= 0.25 * (
        (matrix - matrix.mean()) ** 2
    ).to_numpy().sum()
    centroids = collect_to_pandas(
        spark.read.parquet(warehouse.path("cluster_shapes")).sort("cluster_id")
    )
    assert np.allclose(np.stack(centroids.mean_shape), by_cluster.mean())


def test_identical_shapes_are_assigned_to_same_cluster(frames):
    readings_df = frames.readings(
        make_reading("0501", f"m{energy}", "I", energy) for energy in (1.0, 2.0, 4.0)
    )
    clustered_df = shapes.cluster_shapes(shapes.load_shapes(readings_df))
    assert [row.cluster_id for row in clustered_df.collect()] == [0, 0, 0]


_DAILY_ENERGY_SQL = (
    "SELECT agent, meter_id, flow, reading_date forecast_date, sum(energy) energy FROM t "
    "WHERE version = 'TxF' AND in_month GROUP BY ALL HAVING count(energy) = 24"
)
_HOURLY_ENERGY_SQL = (
    "SELECT agent, hour_no, reading_date forecast_date, sum(energy) energy FROM t "
    "WHERE version = 'TxF' AND in_month AND flow = 'I' AND energy IS NOT NULL GROUP BY ALL"
)


@pytest.mark.parametrize(
    "query, values, series, slots",
    [
        (
            estimates.daily_consumption_forecast,
            _DAILY_ENERGY_SQL,
            ["agent", "meter_id", "flow"],
            [],
        ),
        (estimates.hourly_demand_forecast, _HOURLY_ENERGY_SQL, ["agent"], ["hour_no"]),
    ],
    ids=["daily", "hourly"],
)
def test_forecasts_outperform_historical_mean_baseline(
    spark, market_dir, query, values, series, slots
):
    actuals = query_duckdb(values, "hour_values", market_dir)
    history = actuals[actuals.forecast_date < FIRST_DAY]
    history_days = history.groupby(series).forecast_date.nunique()
    forecasts = (
        collect_to_pandas(query(spark, market_dir))
        .merge(actuals, "left")
        .merge(
            history.groupby(series + slots).energy.mean().rename("naive").reset_index(),
            "left",
        )
    )

    expected_row_counts = dict.fromkeys(
        history_days[history_days >= 28].index, 7 * 24 if slots else 7
    )
    assert forecasts.groupby(series).size().to_dict() == expected_row_counts
    assert np.isfinite(forecasts.forecast).all()
    assert np.allclose(forecasts.actual, forecasts.energy, equal_nan=True)
    eval_rows = forecasts[forecasts.actual > 0]
    median_relative_error = (
        (eval_rows[["forecast", "naive"]].div(eval_rows.actual, axis=0) - 1)
        .abs()
        .median()
    )
    assert median_relative_error["forecast"] <= 0.7 * median_relative_error["naive"]


@pytest.mark.parametrize(
    "model", [forecast.daily_consumption_forecast, forecast.hourly_demand_forecast]
)
def test_future_readings_do_not_leak_into_forecast(spark, market_dir, model):
    readings_df = tables.meter_readings(spark, market_dir)
    history_df = readings_df.where("period < '2024-02' OR right(serial, 2) < '23'")
    assert_same_rows(
        model(history_df, str(FIRST_DAY)).drop("actual"),
        model(readings_df, str(FIRST_DAY)).drop("actual"),
    )


def make_dated_reading(reading_date: date, code: str, hours, **overrides) -> dict:
    return make_reading(
        f"{reading_date:%m%d}",
        code,
        "I",
        hours,
        period=f"{reading_date:%Y-%m}",
        **overrides,
    )


@pytest.mark.parametrize(
    "model, hours",
    [(forecast.daily_consumption_forecast, 24), (forecast.hourly_demand_forecast, 1)],
)
def test_forecast_uses_history_older_than_one_year(frames, model, hours):
    # The meter has no Sunday readings in the past year; older Sundays have half the usual load.
    history_dates = [FIRST_DAY - timedelta(days=days_ago) for days_ago in range(1, 420)]
    readings = [
        make_dated_reading(day, "a", 2.0) for day in history_dates if day.weekday() != 6
    ]
    readings += [
        make_dated_reading(day, "a", 1.0)
        for day in history_dates[365:]
        if day.weekday() == 6
    ]
    forecast_rows = model(frames.readings(readings), str(FIRST_DAY)).collect()
    forecasts_by_day_type = {
        (row.forecast_date.weekday() == 6, row.forecast) for row in forecast_rows
    }
    assert forecasts_by_day_type == {(False, 2.0 * hours), (True, 1.0 * hours)}


def test_revision_risk_meets_auc_threshold(spark, market_dir):
    expected = query_duckdb(
        "SELECT agent, period, meter_id, flow, reading_date, "
        "abs(sum(energy) FILTER (version = 'TxR') - sum(energy) FILTER (version = 'TxF')) > 0.001 "
        "FROM t WHERE period = '2024-02' AND flow IS NOT NULL "
        "GROUP BY 1, 2, 3, 4, 5 HAVING bool_or(version = 'TxR')",
        "readings",
        market_dir,
    )
    scored = collect_to_pandas(estimates.revision_risk(spark, market_dir))
    assert_same_rows(
        scored.drop(columns="risk").itertuples(False), expected.itertuples(False)
    )
    assert scored.risk.between(0, 1).all()
    revised_risk, unrevised_risk = (
        scored.risk[scored.revised == label].to_numpy() for label in (True, False)
    )
    assert (np.sign(revised_risk[:, None] - unrevised_risk).mean() + 1) / 2 >= 0.85


def test_revision_risk_ignores_final_version_of_scored_period(spark, market_dir):
    readings_df = tables.meter_readings(spark, market_dir)
    point_in_time_df = readings_df.where(
        "period < '2024-01' OR (period = '2024-01' AND version = 'TxR')"
    )
    assert_same_rows(
        revision.estimate_revision_risk(point_in_time_df, "2024-01").drop("revised"),
        revision.estimate_revision_risk(readings_df, "2024-01").drop("revised"),
    )


def test_voltage_imputation_meets_accuracy_threshold(spark, market_dir):
    expected = query_duckdb(
        "SELECT meter_id, IF(count(DISTINCT voltage_level) = 1, min(voltage_level), NULL) "
        "FROM t GROUP BY 1 HAVING bool_or(loss_factor <> 0)",
        "factors",
        market_dir,
    )
    predictions = collect_to_pandas(
        estimates.voltage_level_imputation(spark, market_dir)
    )
    assert_same_rows(
        predictions[["meter_id", "known_level"]].itertuples(False),
        expected.itertuples(False),
    )
    labelled = predictions[predictions.known_level.notna()]
    assert predictions.predicted_level.isin(labelled.known_level).all()
    assert (labelled.predicted_level == labelled.known_level).mean() >= 0.85


def test_voltage_imputation_excludes_meters_own_label(frames):
    meters = [
        ("a", 1.12, "1"),
        ("b", 1.12, "1"),
        ("c", 1.13, "1"),
        ("doubtful", 1.121, "4"),
    ]
    meters += [("unknown", 1.01, None), ("alone", 1.011, "3")]
    factors_df = frames.factors(
        make_factor("0501", code, value, voltage_level=level)
        for code, value, level in meters
    )
    predictions_df = voltage.impute_voltage_levels(factors_df).drop("known_level")
    assert dict(predictions_df.collect()) == {
        **dict.fromkeys(["a", "b", "c", "doubtful", "alone"], "1"),
        "unknown": "3",
    }


def test_inspection_flags_only_sustained_deviation_from_history_and_peers(frames):
    rng = np.random.default_rng(1)
    # Per-meter load multiplier as a function of the day; None means no reading that day.
    load_multipliers = {
        "tampered": lambda day: 0.5 if day >= 40 else 1,
        "dropped with gaps": lambda day: 0.3 if day >= 35 else 1,
        "dark": lambda day: None if day >= 35 else 1,
        "steady with gaps": lambda day: 1,
        "one odd day": lambda day: 9 if day == 55 else 1,
        "short outage": lambda day: None if day >= 57 else 1,
        "new": lambda day: 1 if day >= 50 else None,
        "sold": lambda day: 1,
        "without peers": lambda day: 1,
        **{f"normal {i}": lambda day: 1 for i in range(8)},
    }
    readings = [make_dated_reading(date(2022, 1, 1), "normal 0", 1.0)]
    for day in range(60):
        reading_date = date(2021, 5, 1) + timedelta(days=day)
        # Simulate a 30% seasonal increase across all meters from day 40.
        base_load = (1.3 if day >= 40 else 1) * (
            0.4 if reading_date.weekday() == 6 else 1
        )
        for code, multiplier in load_multipliers.items():
            if multiplier(day) is not None:
                hourly_values = list(
                    base_load * multiplier(day) * rng.normal(1, 0.1, len(HOURS))
                )
                hours_reported = (
                    12 + day % 12 if "gaps" in code and day >= 35 else len(HOURS)
                )
                agent = "BUYER" if code == "sold" and day >= 40 else "DEMO"
                readings.append(
                    make_dated_reading(
                        reading_date, code, hourly_values[:hours_reported], agent=agent
                    )
                )
    codes_with_voltage_level = load_multipliers.keys() - {"without peers"}
    factors_df = frames.factors(
        make_factor("0501", code, 1.1) for code in codes_with_voltage_level
    )

    ranked = collect_to_pandas(
        inspection.detect_abnormal_meters(frames.readings(readings), factors_df)
    )

    assert len(ranked) == len(load_multipliers) + 1
    flagged = ranked[ranked.inspect].set_index("place").meter_id.to_dict()
    assert flagged == {1: "dark", 2: "dropped with gaps", 3: "tampered"}
    assert (ranked.place == ranked.score.rank(method="min", ascending=False)).all()
    assert_same_rows(
        ranked[ranked.status != "compared"][["meter_id", "status"]].itertuples(False),
        [
            ("dark", "silent"),
            ("new", "short_history"),
            ("sold", "moved"),
            ("sold", "short_history"),
        ],
    )
    assert ranked.compared_with[ranked.meter_id == "without peers"].item() == "market"
