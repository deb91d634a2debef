"""Tests for model accuracy on holdout data and for the absence of future data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.compare import assert_matches_sql, run_sql, to_sorted_tuples
from tests.fleet import Reading, Write, timestamp_at, frame
from voltspan import schemas
from voltspan.functions.columns import derive
from voltspan.models.charging_load import forecast_charging_load
from voltspan.models.clusters import USAGE_FEATURES, cluster_vehicles_by_usage
from voltspan.models.next_charge import predict_next_charge
from voltspan.models.pack_faults import score_pack_faults
from voltspan.models.pack_life import WearModel, forecast_pack_life
from voltspan.models.soc_rates import predict_charge_durations, predict_trip_soc_use
from voltspan.models.temperature import forecast_temperatures
from voltspan.operators.readings import build_reading_timeline
from voltspan.operators.session_log import get_latest_sessions, build_session_timeline
from voltspan.plans import forecasts
from voltspan.plans.common_sql import (
    HISTORIES,
    LOGGED_SESSIONS,
    USABLE_READINGS,
    detect_sessions_sql,
)
from voltspan.plans.forecasts import LOAD_CUTOFF, READING_CUTOFF, SESSION_CUTOFF
from voltspan.sources.archive import load

CHARGE_EXAMPLES_SQL = f"""
SELECT vehicle_id, start_ts, length_s AS actual_s FROM {LOGGED_SESSIONS}
WHERE session_type = 'charge' AND length_s >= 60
  AND 0 <= start_soc AND start_soc < end_soc AND end_soc <= 100"""

TRIP_EXAMPLES_SQL = f"""
SELECT vehicle_id, start_ts, start_soc - end_soc AS actual_use FROM {LOGGED_SESSIONS}
WHERE session_type = 'discharge' AND length_s >= 60
  AND start_soc BETWEEN 0 AND 100 AND end_soc BETWEEN 0 AND 100"""

NEXT_SESSION_EXAMPLES_SQL = f"""
SELECT vehicle_id, start_ts,
       lead(session_type) OVER (PARTITION BY vehicle_id ORDER BY start_ts) = 'charge' AS charged_next
FROM {LOGGED_SESSIONS} QUALIFY session_type = 'discharge' AND charged_next IS NOT NULL"""

TEMPERATURE_EXAMPLES_SQL = f"""
WITH kept AS (
    SELECT vehicle_id, ts, arg_max(temp_max, seq) AS temp_max FROM {USABLE_READINGS}
    WHERE temp_max <= 100 GROUP BY ALL)
SELECT a.vehicle_id, a.ts, a.temp_max, b.temp_max AS actual_temp
FROM kept a ASOF LEFT JOIN kept b ON a.vehicle_id = b.vehicle_id AND a.ts + INTERVAL 600 SECOND <= b.ts
WHERE b.ts <= a.ts + INTERVAL 660 SECOND"""


def check_holdout_and_get_training_labels(
    result_df, examples_sql: str, cutoff: date, archive: str
) -> np.ndarray:
    """Assert that the result contains exactly the holdout examples, and return the training labels."""
    time_col = result_df.columns[1]
    holdout_sql = f"SELECT * FROM ({examples_sql}) WHERE {time_col} >= '{cutoff}'"
    assert_matches_sql(result_df.drop(result_df.columns[-1]), holdout_sql, archive)
    return (
        run_sql(
            f"SELECT * FROM ({examples_sql}) WHERE {time_col} < '{cutoff}'", archive
        )
        .columns[-1]
        .to_numpy()
    )


def get_actual_and_predicted(result_df) -> np.ndarray:
    """Return the actual and predicted values from the last two columns of the result."""
    values = np.array(
        result_df.select(*result_df.columns[-2:]).collect(), dtype=float
    ).T
    assert np.isfinite(values).all()
    return values


@pytest.mark.parametrize(
    "query, examples",
    [
        (forecasts.charge_duration_model, CHARGE_EXAMPLES_SQL),
        (forecasts.trip_soc_use_model, TRIP_EXAMPLES_SQL),
    ],
    ids=["charges", "trips"],
)
def test_rate_models_halve_median_baseline_error(
    spark, medium_archive, query, examples
):
    result_df = query(spark, medium_archive)
    baseline = np.median(
        check_holdout_and_get_training_labels(
            result_df, examples, SESSION_CUTOFF, medium_archive
        )
    )
    actual, predicted = get_actual_and_predicted(result_df)
    assert predicted.min() >= 0
    assert np.median(abs(predicted - actual)) <= 0.5 * np.median(abs(baseline - actual))


def test_next_charge_model_beats_base_rate(spark, medium_archive):
    result_df = forecasts.next_charge_model(spark, medium_archive)
    base_rate = check_holdout_and_get_training_labels(
        result_df, NEXT_SESSION_EXAMPLES_SQL, SESSION_CUTOFF, medium_archive
    ).mean()
    actual, predicted = get_actual_and_predicted(result_df)
    assert np.mean((predicted - actual) ** 2) <= 0.8 * np.mean(
        (base_rate - actual) ** 2
    )


def test_temperature_forecast_beats_persistence_baseline(spark, medium_archive):
    result_df = forecasts.temperature_forecast(spark, medium_archive)
    check_holdout_and_get_training_labels(
        result_df, TEMPERATURE_EXAMPLES_SQL, READING_CUTOFF, medium_archive
    )
    rmse_exprs = (
        f"sqrt(avg(pow({column} - actual_temp, 2)))"
        for column in ("predicted_temp", "temp_max")
    )
    model_rmse, baseline_rmse = result_df.selectExpr(*rmse_exprs).first()
    assert model_rmse <= 0.85 * baseline_rmse


def test_load_forecast_beats_recent_mean_without_leakage(spark, large_archive):
    sessions_df = get_latest_sessions(load(spark, large_archive, "session_log"))
    charge_starts_sql = (
        f"SELECT start_ts FROM {LOGGED_SESSIONS} WHERE session_type = 'charge'"
    )
    elapsed = run_sql(charge_starts_sql, large_archive)[
        "start_ts"
    ].to_numpy() - np.datetime64(LOAD_CUTOFF)
    hour_offsets = elapsed // np.timedelta64(1, "h")
    actual, predicted = get_actual_and_predicted(
        forecasts.charging_load_forecast(spark, large_archive).orderBy("hour_start")
    )
    assert list(actual) == [np.sum(hour_offsets == hour) for hour in range(168)]
    recent_mean = np.sum((hour_offsets < 0) & (hour_offsets >= -672)) / 672
    assert np.mean(abs(predicted - actual)) <= 0.75 * np.mean(abs(recent_mean - actual))

    train_only_forecast_df = forecast_charging_load(
        sessions_df.where(f"start_ts < '{LOAD_CUTOFF}'"), LOAD_CUTOFF
    )
    np.testing.assert_allclose(
        get_actual_and_predicted(train_only_forecast_df.orderBy("hour_start"))[1],
        predicted,
    )


def test_load_forecast_trains_on_old_history_and_skips_days_without_data(spark):
    first_start_ts = datetime.combine(LOAD_CUTOFF, datetime.min.time()) - timedelta(
        days=300, hours=-7
    )
    charges = [
        Write(day, "v", "charge", first_start_ts + timedelta(days=day))
        for day in range(112)
    ]
    outlier = Write(999, start_ts=datetime(2010, 1, 1))
    forecast_df = forecast_charging_load(
        frame(spark, [*charges, outlier], schemas.SESSION_LOG_SCHEMA), LOAD_CUTOFF
    )
    for row in forecast_df.collect():
        assert row.predicted_charges == pytest.approx(
            float(row.hour_start.hour == 7), abs=0.05
        )


def test_pack_life_uses_calendar_days(spark):
    def make_trips(vehicle_id: str, days: range) -> list[Write]:
        return [
            Write(
                0,
                vehicle_id,
                "discharge",
                timestamp_at(d * 86_400),
                timestamp_at(d * 86_400 + 3_600),
                100.0,
                0.0,
            )
            for d in days
        ]

    log_rows = make_trips("daily", range(71)) + make_trips("weekly", range(0, 71, 7))
    log_rows += (
        make_trips("absent", range(5))
        + make_trips("absent", range(61, 71))
        + make_trips("absent", range(-2_000, -1_999))
    )
    sessions_df = get_latest_sessions(
        frame(spark, log_rows, schemas.SESSION_LOG_SCHEMA)
    )
    empty_timeline = build_reading_timeline(frame(spark, []))
    packs = {
        row.vehicle_id: row
        for row in forecast_pack_life(empty_timeline, sessions_df).collect()
    }
    assert {
        vehicle_id: (row.days_seen, row.cycles_per_day)
        for vehicle_id, row in packs.items()
    } == {
        "daily": (71, 1.0),
        "weekly": (71, 11 / 71),
        "absent": (71, 1.0),
    }
    assert packs["daily"].replace_date < packs["weekly"].replace_date
    negligible_wear_df = forecast_pack_life(
        empty_timeline, sessions_df, WearModel(rated_cycles=1e7, shelf_years=1e4)
    )
    assert to_sorted_tuples(negligible_wear_df, "replace_date") == [(None,)] * 3


@pytest.mark.parametrize("archive", ["medium_archive", "awkward_archive"])
def test_charging_plan_is_feasible_and_within_one_percent_of_optimal(
    spark, request, archive
):
    archive = request.getfixturevalue(archive)
    plan_df = forecasts.charging_peak_shaving(spark, archive)
    windows_sql = f"""
        WITH charges AS (
            SELECT *, least(greatest(end_ts, lead(start_ts) OVER (PARTITION BY vehicle_id ORDER BY start_ts)),
                            end_ts + INTERVAL 12 HOUR) AS deadline
            FROM {LOGGED_SESSIONS} QUALIFY session_type = 'charge' AND length_s > 0),
        hours AS (SELECT *, unnest(range(date_trunc('hour', start_ts), deadline, INTERVAL 1 HOUR)) AS h FROM charges)
        SELECT vehicle_id, start_ts, h AS hour_start,
            date_diff('second', greatest(h, start_ts), least(h + INTERVAL 1 HOUR, deadline)) AS window_s,
            greatest(date_diff('second', greatest(h, start_ts), least(h + INTERVAL 1 HOUR, end_ts)), 0) AS actual_s
        FROM hours"""
    assert_matches_sql(plan_df.drop("planned_s"), windows_sql, archive)
    slots = plan_df.toPandas()
    charge_keys = ["vehicle_id", "start_ts"]
    assert slots.planned_s.between(0, slots.window_s).all()
    totals = slots.groupby(charge_keys)[["planned_s", "actual_s"]].transform("sum")
    np.testing.assert_allclose(totals.planned_s, totals.actual_s, rtol=0, atol=1e-4)

    # Price each hour at its planned load. By convexity, the cheapest plan gives a lower bound on the sum of squared loads.
    slots = slots.assign(
        price=slots.groupby("hour_start").planned_s.transform("sum"),
        length=totals.actual_s,
    )
    slots = slots.sort_values("price")
    cheapest_plan = (
        slots.length - slots.groupby(charge_keys).window_s.cumsum() + slots.window_s
    ).clip(0, slots.window_s)
    sum_squared_loads = slots.price @ slots.planned_s
    assert (
        sum_squared_loads
        <= 1.01 * (slots.price @ cheapest_plan) ** 2 / sum_squared_loads
    )


def test_clusters_are_compact_and_assign_vehicles_to_nearest_centroid(
    spark, medium_archive
):
    vehicles = forecasts.usage_clusters(spark, medium_archive).toPandas()
    features = vehicles[list(USAGE_FEATURES)].to_numpy()
    labels = vehicles.cluster_no.to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.stack(
        [
            ((scaled - scaled[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(4)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95
    assert distances[labels, np.arange(len(labels))].sum() <= 0.5 * (scaled**2).sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    def make_sessions(vehicle_id: str) -> list[Write]:
        trips = [
            Write(1, vehicle_id),
            Write(2, vehicle_id, start_ts=timestamp_at(900), end_ts=timestamp_at(1100)),
        ]
        return [
            *trips,
            Write(
                3,
                vehicle_id,
                "charge",
                timestamp_at(2000),
                timestamp_at(5000),
                20.0,
                90.0,
            ),
        ]

    log_df = frame(
        spark,
        [*make_sessions("a"), *make_sessions("b"), Write(4, "never charged")],
        schemas.SESSION_LOG_SCHEMA,
    )
    assert to_sorted_tuples(cluster_vehicles_by_usage(get_latest_sessions(log_df))) == [
        (v, 2.0, 400.0, 3000.0, 20.0, 0) for v in "ab"
    ]


@pytest.mark.parametrize(
    "predict, kind, socs, surprise",
    [
        (
            predict_charge_durations,
            "charge",
            (20.0, 80.0),
            {"end_ts": datetime(2015, 4, 3, 0, 2)},
        ),
        (predict_trip_soc_use, "discharge", (80.0, 60.0), {"end_soc": 1.0}),
    ],
    ids=["charges", "trips"],
)
def test_rate_models_use_only_completed_sessions(
    spark, either_way, predict, kind, socs, surprise
):
    """Compare two unseen vehicles that differ only in a session not completed before their last one starts."""

    def make_session(vehicle_id: str, day: int, minute: int = 0) -> Write:
        start = datetime(2015, 3, 31) + timedelta(days=day, minutes=minute)
        return Write(
            day,
            vehicle_id,
            kind,
            start,
            start + timedelta(minutes=2 + 58 * (day < 3)),
            *socs,
        )

    log_rows = [make_session("old", day) for day in (-2, -1, 0)] + [
        make_session(v, 3, minute=2) for v in "ab"
    ]
    log_rows += [
        make_session("a", 3)._replace(**surprise),
        make_session("b", 3)._replace(end_ts=datetime(2015, 4, 3, 9)),
    ]
    result_df = predict(
        get_latest_sessions(frame(spark, log_rows, schemas.SESSION_LOG_SCHEMA)),
        SESSION_CUTOFF,
    )
    _, (predicted_a, predicted_b) = get_actual_and_predicted(
        result_df.where("minute(start_ts) = 2")
    )
    assert (
        predicted_a
        == predicted_b
        == pytest.approx(3600 if kind == "charge" else 20 / 30)
    )


def test_next_charge_model_ignores_future_sessions(spark, awkward_archive):
    log_df = load(spark, awkward_archive, "session_log")
    is_past = "start_ts < '2015-04-15'"
    perturbed_df = derive(
        log_df,
        session_type=f"IF({is_past}, session_type, 'charge')",
        start_soc=f"IF({is_past}, start_soc, 1)",
    )
    result_dfs = (
        predict_next_charge(build_session_timeline(df), SESSION_CUTOFF)
        for df in (log_df, perturbed_df)
    )
    original_predictions, perturbed_predictions = (
        get_actual_and_predicted(df.where(is_past).orderBy("vehicle_id", "start_ts"))[1]
        for df in result_dfs
    )
    assert 0 <= original_predictions.min() and original_predictions.max() <= 1
    np.testing.assert_allclose(perturbed_predictions, original_predictions, atol=1e-6)


def test_temperature_forecast_ignores_future_readings(spark, awkward_archive):
    readings_df = load(spark, awkward_archive, "readings")
    is_past = "ts < '2015-05-07 06:00:00'"
    cutoff = date(2015, 5, 6)
    result_df = forecast_temperatures(readings_df, cutoff)
    check_holdout_and_get_training_labels(
        result_df, TEMPERATURE_EXAMPLES_SQL, cutoff, awkward_archive
    )
    perturbed_df = derive(
        readings_df,
        current_a=f"IF({is_past}, 1, 9) * current_a",
        temp_max=f"temp_max - IF({is_past}, 0, 30)",
    )
    original_predictions, perturbed_predictions = (
        get_actual_and_predicted(df.where(is_past).orderBy("vehicle_id", "ts"))[1]
        for df in (result_df, forecast_temperatures(perturbed_df, cutoff))
    )
    np.testing.assert_allclose(perturbed_predictions, original_predictions, atol=1e-6)


def test_fault_scores_flag_injected_faults_but_not_heavy_load(spark):
    rng = random.Random(7)

    def simulate_pack(
        vehicle_id,
        mean_current_a=60,
        resistance=1,
        capacity=1.0,
        imbalance=0,
        dropout_rate=0.0,
    ):
        """Yield readings for twenty ten-minute trips, with heating proportional to the current squared."""
        for trip in range(20):
            current_a = mean_current_a * rng.uniform(0.5, 1.5)
            ambient_temp = rng.uniform(15, 25)
            for i in range(20):
                pack_temp = ambient_temp + resistance * current_a**2 * i / 40_000
                soc = (
                    255.0
                    if rng.random() < dropout_rate
                    else 90 - current_a * i / 150 / capacity
                )
                probe_temps = round(pack_temp + 3 + imbalance), round(pack_temp)
                yield Reading(
                    i,
                    vehicle_id,
                    timestamp_at(3600 * trip + 30 * i),
                    current_a,
                    soc,
                    *probe_temps,
                )

    packs = [simulate_pack(f"healthy {n}") for n in range(40)] + [
        simulate_pack("driven hard", mean_current_a=100)
    ]
    packs += [
        simulate_pack("heating", resistance=2),
        simulate_pack("soc_swing", capacity=0.6),
        simulate_pack("spread", imbalance=5),
    ]
    packs += [simulate_pack("sensor_faults", dropout_rate=0.4)]
    packs += [
        [Reading(0, "one bad row", timestamp_at(0), math.nan), Reading(1, None, None)]
    ]
    scores_df = score_pack_faults(
        frame(spark, [reading for readings in packs for reading in readings])
    )
    assert (
        scores_df.where("fault_score IS NOT NULL AND NOT isnan(fault_score)").count()
        == 46
    )
    faults = ("heating", "sensor_faults", "soc_swing", "spread")
    assert to_sorted_tuples(
        scores_df.where("inspect"), "vehicle_id", "main_signal"
    ) == [(name, name) for name in faults]


def test_capacity_fade_heat_and_deep_cycles_each_shorten_pack_life(spark):
    def generate_year_of_trips(
        vehicle_id: str,
        fade_per_year: float = 0.02,
        depth: float = 20,
        trips_per_day: int = 4,
    ):
        for n in range(365 * trips_per_day):
            start = datetime(2014, 5, 1) + timedelta(days=n / trips_per_day)
            duration_s = round(
                120 * depth * math.exp(-fade_per_year * n / trips_per_day / 365.25)
            )
            end = start + timedelta(seconds=duration_s)
            yield Write(n, vehicle_id, "discharge", start, end, 90.0, 90.0 - depth)

    log_rows = [
        *generate_year_of_trips("gentle"),
        *generate_year_of_trips("hot"),
        *generate_year_of_trips("fading", fade_per_year=0.12),
    ]
    log_rows += [
        *generate_year_of_trips("deep", depth=80, trips_per_day=1),
        Write(0, "one bad trip", end_soc=255.0),
    ]
    readings = [
        Reading(i, "hot", timestamp_at(30 * i), temp_max=48) for i in range(3)
    ] + [Reading(9, None, None)]
    sessions_df = get_latest_sessions(
        frame(spark, log_rows, schemas.SESSION_LOG_SCHEMA)
    )
    forecast_df = forecast_pack_life(
        build_reading_timeline(frame(spark, readings)), sessions_df
    )
    packs = {pack.vehicle_id: pack for pack in forecast_df.collect()}
    assert packs["fading"].measured_fade == pytest.approx(12, abs=0.1)
    for degraded_id in ("fading", "hot", "deep"):
        assert packs[degraded_id].replace_date < packs["gentle"].replace_date
    assert len(packs) == 5
    assert all(
        pack.as_of <= pack.earliest_replace_date <= pack.replace_date
        for pack in packs.values()
    )


@pytest.mark.parametrize(
    "query, vehicles",
    [
        (
            forecasts.pack_fault_scores,
            "SELECT DISTINCT vehicle_id FROM readings WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL",
        ),
        (
            forecasts.pack_life_forecast,
            f"SELECT vehicle_id FROM {LOGGED_SESSIONS} UNION SELECT vehicle_id FROM {detect_sessions_sql(HISTORIES, 4)}",
        ),
    ],
    ids=["faults", "life"],
)
def test_pack_models_return_one_row_per_vehicle_with_finite_values(
    spark, awkward_archive, query, vehicles
):
    packs = query(spark, awkward_archive).collect()
    expected = run_sql(vehicles, awkward_archive)["vehicle_id"].to_pylist()
    assert sorted(pack.vehicle_id for pack in packs) == sorted(expected)
    assert all(
        math.isfinite(value)
        for pack in packs
        for value in pack
        if isinstance(value, float)
    )
