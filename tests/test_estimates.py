"""Test that sketches stay within their error bounds and rainflow counts match a brute-force reference."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import by_hand
from tests.compare import run_sql, to_sorted_tuples
from tests.fleet import Reading, timestamp_at, frame, generate_reading_history
from voltspan.operators import rainflow
from voltspan.operators.readings import build_reading_timeline
from voltspan.operators.usage import approx_active_vehicles
from voltspan.operators.words import find_frequent_words
from voltspan.plans.catalog import QUERIES
from voltspan.plans.common_sql import HISTORIES, USABLE_READINGS, VALID_WRITES
from voltspan.plans.words_sql import WORD_COUNT


@pytest.fixture(params=["medium_archive", "awkward_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def reference_cycle_counts(socs_by_vehicle: dict[str, list[float]]) -> list[tuple]:
    return sorted(
        (vehicle_id, band, *counts)
        for vehicle_id, socs in socs_by_vehicle.items()
        for band, counts in by_hand.rainflow(socs).items()
    )


def test_rainflow_matches_reference_on_synthetic_histories(spark, either_way):
    rng = random.Random(2)
    socs_by_vehicle = {
        "nested": [100, 20, 60, 40, 90, 0],
        "flat": [50, 50, 255, 50],
        "one swing": [0, 30, 30, 100],
        "ties": [rng.choice([0, 10, 20, 100]) for _ in range(400)],
        "spiral": [50 + (-1) ** i * abs(i - 100) / 2 for i in range(200)],
        "shrinking": [50 + (-1) ** i * (20_000 - i) / 401 for i in range(20_000)],
        "restless": [reading.soc for reading in generate_reading_history(rng, "", 600)],
    }
    readings = [
        Reading(i, vehicle_id, timestamp_at(i), soc=float(soc))
        for vehicle_id in socs_by_vehicle
        for i, soc in enumerate(socs_by_vehicle[vehicle_id])
    ]
    cycles = to_sorted_tuples(
        rainflow.count_rainflow_cycles(
            build_reading_timeline(frame(spark, readings + readings[:50]))
        )
    )
    assert cycles == reference_cycle_counts(socs_by_vehicle)
    assert [row[1:] for row in cycles if row[0] == "nested"] == [
        (20, 1, 0),
        (70, 1, 0),
        (90, 0, 1),
    ]


def test_rainflow_matches_reference_on_archive(spark, archive):
    soc_histories = run_sql(
        f"SELECT vehicle_id, list(soc ORDER BY pos) AS socs FROM {HISTORIES} GROUP BY 1",
        archive,
    )
    expected = reference_cycle_counts(
        {row["vehicle_id"]: row["socs"] for row in soc_histories.to_pylist()}
    )
    assert to_sorted_tuples(QUERIES["soc_rainflow_cycles"](spark, archive)) == expected


def test_current_quantiles_are_within_rank_error_bound(spark, archive):
    query = f"SELECT vehicle_id, sign, list(abs(current_a)) AS amps FROM {USABLE_READINGS} GROUP BY ALL"
    exact_rows = run_sql(query, archive).to_pylist()
    amps_by_group = {
        (row["vehicle_id"], row["sign"]): sorted(row["amps"]) for row in exact_rows
    }
    estimates = QUERIES["approx_current_quantiles"](spark, archive).collect()
    assert len(estimates) == len(amps_by_group)
    for vehicle_id, sign, count, *quantiles in estimates:
        amps = amps_by_group[vehicle_id, sign]
        assert count == len(amps) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amps, value) + 1
            max_rank = bisect_right(amps, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_close_to_distinct_counts(estimates, session_starts) -> None:
    vehicles_by_date = defaultdict(set)
    for vehicle_id, start_ts in session_starts:
        vehicles_by_date[start_ts.date()].add(vehicle_id)
    assert sorted(row.active_date for row in estimates) == sorted(vehicles_by_date)
    for day, *counts in estimates:
        for window_days, estimate in zip((1, 7, 30), counts, strict=True):
            exact_count = len(
                set().union(
                    *(
                        vehicles_by_date.get(day - timedelta(days=offset), ())
                        for offset in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_active_vehicle_counts_are_within_error_bound_on_archive(spark, archive):
    session_starts = run_sql(
        f"SELECT vehicle_id, start_ts FROM {VALID_WRITES}", archive
    ).to_pylist()
    estimates = QUERIES["approx_active_vehicles"](spark, archive).collect()
    assert_close_to_distinct_counts(estimates, (row.values() for row in session_starts))


def test_active_vehicle_counts_are_within_error_bound_at_high_cardinality(spark):
    rng = random.Random(4)
    session_starts = [
        (
            str(rng.randrange(60_000)),
            timestamp_at(86_400 * rng.choice([0, 1, 6, 7, 30])),
        )
        for _ in range(100_000)
    ]
    estimates_df = approx_active_vehicles(
        frame(spark, session_starts, "vehicle_id STRING, start_ts TIMESTAMP_NTZ")
    )
    assert_close_to_distinct_counts(estimates_df.collect(), session_starts)


def assert_heavy_hitters(estimates, exact_counts: Counter) -> None:
    expected_total = exact_counts.total()
    assert {
        word for word, n in exact_counts.items() if n >= 0.001 * expected_total
    } <= {row.word for row in estimates}
    for word, n, total_tokens in estimates:
        assert total_tokens == expected_total
        assert (
            exact_counts[word] >= 0.0009 * expected_total
            and abs(n - exact_counts[word]) <= 0.0001 * expected_total
        )


def test_finds_frequent_words_in_archive(spark, archive):
    exact_rows = run_sql(WORD_COUNT, archive).to_pylist()
    exact_counts = Counter({row["word"]: row["n"] for row in exact_rows if row["word"]})
    assert_heavy_hitters(
        QUERIES["approx_frequent_words"](spark, archive).collect(), exact_counts
    )


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    exact_counts = Counter({"the": 100_000, "just": 300, "nearly": 299, "not": 269})
    exact_counts.update(f"code{n}" for n in range(300_000 - exact_counts.total()))
    words = random.Random(6).sample(list(exact_counts.elements()), exact_counts.total())
    lines = [(" ".join(words[i : i + 1000]),) for i in range(0, len(words), 1000)]
    assert_heavy_hitters(
        find_frequent_words(frame(spark, lines, "line_text STRING")).collect(),
        exact_counts,
    )
