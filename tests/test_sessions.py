"""Tests for session detection against hand-computed cases and a reference implementation."""

import random
from collections import defaultdict
from itertools import accumulate, product

import pytest

from tests import by_hand
from tests.compare import to_sorted_tuples
from tests.fleet import Reading, timestamp_at, drive, frame, generate_reading_history
from voltspan.operators.boundaries import (
    pair_boundaries,
    extract_session_boundaries,
    union_session_types,
)
from voltspan.operators.debounce import prefix_scan_block_effects
from voltspan.operators.readings import build_reading_timeline
from voltspan.operators.resume import (
    DETECTOR_STATE_SCHEMA,
    resume_span_detection,
    extract_detector_states,
)
from voltspan.operators.runs import charge_state
from voltspan.operators.sessions import (
    BATCH_RULE,
    STREAM_RULE,
    SessionRule,
    get_all_sessions,
    get_closed_sessions,
    detect_spans,
)
from voltspan.operators.timeline import BLOCK_COLUMN, MAX_BLOCKS
from voltspan.workspace import create_empty_df, stage

CLOSED_COLUMNS = (
    "vehicle_id session_no session_type start_ts end_ts start_soc end_soc ended_by "
    "temp_max temp_min closed_seq"
).split()

# Each case is (pattern, expected sessions). A session is (type, start index, end index, duration in minutes).
BATCH_CASES = {
    "reaching the bound does not confirm": ("P4", []),
    "the last session ends at the last reading": ("P5", [("discharge", 0, 4, 2)]),
    "eight opposite readings are absorbed": ("P5 N8", [("discharge", 0, 12, 6)]),
    "a reversal is backdated": (
        "P5 N9",
        [("discharge", 0, 5, 2), ("charge", 5, 13, 4)],
    ),
    "a blip moves the anchor only": (
        "P5 N4 P1 N6",
        [("discharge", 0, 10, 5), ("charge", 10, 15, 2)],
    ),
    "the lead-in is in no session": ("N2 P7", [("discharge", 2, 8, 3)]),
    "flapping confirms nothing": ("P1 N1 " * 10, []),
    "a vehicle may start by charging": ("N5", [("charge", 0, 4, 2)]),
}

# Each case is (pattern, time step overrides, expected closed sessions).
# A session is (type, start index, end index, start SOC, end SOC, max temperature, min temperature).
STREAM_CASES = {
    "temperatures run to the confirmation": (
        "P6 N11",
        {},
        [("discharge", 0, 6, 50, 56, 46, 10)],
    ),
    "a later session covers its anchor": (
        "P6 N11 P11",
        {},
        [("discharge", 0, 6, 50, 56, 46, 10), ("charge", 6, 17, 56, 67, 57, 16)],
    ),
    "the end SOC comes from after the gap": (
        "P8",
        {7: 1800},
        [("discharge", 0, 6, 50, 57, 37, 10)],
    ),
    "a second less is no stop": ("P8", {7: 1799}, []),
    "charges are not split": ("N8", {7: 3600}, []),
    "braking keeps the gap clock running": (
        "P7 N1 P1",
        {7: 900, 8: 900},
        [("discharge", 0, 6, 50, 58, 38, 10)],
    ),
    "a stop before charging stays in the trip": (
        "P6 N11",
        {6: 7200},
        [("discharge", 0, 6, 50, 56, 46, 10)],
    ),
    "one reading can fire two cuts": (
        "N6 P11",
        {16: 1800},
        [("charge", 0, 6, 50, 56, 46, 10), ("discharge", 6, 15, 56, 66, 36, 16)],
    ),
    "two stops in a row leave an empty trip": (
        "P9",
        {7: 1800, 8: 1800},
        [("discharge", 0, 6, 50, 57, 37, 10), ("discharge", 7, 7, 57, 58, 38, 17)],
    ),
    "stops before any confirmation cut nothing": ("P3", {1: 1800, 2: 1800}, []),
}


def group_by_vehicle(sessions_df) -> dict[str, list]:
    sessions_by_vehicle = defaultdict(list)
    for session in sorted(sessions_df.collect(), key=lambda row: row.session_no):
        sessions_by_vehicle[session.vehicle_id].append(session)
    return sessions_by_vehicle


@pytest.fixture(scope="module")
def batch_results(spark):
    readings = [
        r for case, (pattern, _) in BATCH_CASES.items() for r in drive(pattern, case)
    ]
    return group_by_vehicle(
        get_all_sessions(
            detect_spans(build_reading_timeline(frame(spark, readings)), BATCH_RULE)
        )
    )


@pytest.fixture(scope="module")
def stream_results(spark):
    readings = [
        r
        for case, (pattern, step_overrides, _) in STREAM_CASES.items()
        for r in drive(pattern, case, step_overrides)
    ]
    return group_by_vehicle(
        get_closed_sessions(
            detect_spans(build_reading_timeline(frame(spark, readings)), STREAM_RULE)
        )
    )


@pytest.mark.parametrize("case", BATCH_CASES)
def test_batch_rule(batch_results, case):
    _, expected = BATCH_CASES[case]
    actual = [
        (s.session_type, s.start_ts, s.end_ts, s.duration_min, s.soc_delta)
        for s in batch_results[case]
    ]
    assert actual == [
        (
            session_type,
            timestamp_at(30 * start_idx),
            timestamp_at(30 * end_idx),
            duration_min,
            end_idx - start_idx,
        )
        for session_type, start_idx, end_idx, duration_min in expected
    ]


@pytest.mark.parametrize("case", STREAM_CASES)
def test_stream_rule(stream_results, case):
    pattern, step_overrides, expected = STREAM_CASES[case]
    seq_by_ts = {
        reading.ts: reading.seq for reading in drive(pattern, case, step_overrides)
    }
    assert [
        (
            s.session_type,
            seq_by_ts[s.start_ts],
            seq_by_ts[s.end_ts],
            s.start_soc,
            s.end_soc,
            s.temp_max,
            s.temp_min,
        )
        for s in stream_results[case]
    ] == expected


@pytest.mark.parametrize("bound", [1, 2])
def test_debounce_counter_matches_reference_for_all_ten_sign_sequences(spark, bound):
    sequences = list(product([-1, 1], repeat=10))
    readings = [
        Reading(i, str(sequence_id), timestamp_at(i), float(sign))
        for sequence_id, signs in enumerate(sequences)
        for i, sign in enumerate(signs)
    ]
    expected = []
    for sequence_id, signs in enumerate(sequences):
        counters = by_hand.debounce_counters(signs, bound)
        mode = "unknown"
        for pos, sign in enumerate(signs, start=1):
            if counters[pos - 1] == sign * bound:
                mode = "charge" if sign < 0 else "discharge"
            expected.append((str(sequence_id), pos, counters[pos], mode))
    states_df = charge_state(build_reading_timeline(frame(spark, readings)), bound)
    assert to_sorted_tuples(
        states_df, "vehicle_id", "pos", "counter", "mode"
    ) == sorted(expected)


def test_debounce_counter_propagates_across_non_saturating_blocks(
    spark, hot_keys_split
):
    readings = drive("P3" + " N1 P1" * 100 + " P2 N7" + " P1 N1" * 100 + " N2")
    sessions_df = get_all_sessions(
        detect_spans(build_reading_timeline(frame(spark, readings)), BATCH_RULE)
    )
    assert to_sorted_tuples(sessions_df, "session_no", "opening.seq") == [
        (1, 202),
        (2, 411),
    ]


def reference_closed_sessions(
    histories: dict[str, list[Reading]], rule: SessionRule
) -> list[tuple]:
    return sorted(
        (vehicle_id, *session)
        for vehicle_id, readings in histories.items()
        for session in by_hand.closed_sessions(readings, rule.bound, rule.parking_gap_s)
    )


@pytest.mark.parametrize("bound, gap_s", [(5, 1800), (1, 60)])
def test_shuffled_random_histories_match_reference(spark, either_way, bound, gap_s):
    rule = SessionRule(bound, gap_s, temperatures=True, closed_seq=True)
    rng = random.Random(bound)
    histories = {
        str(size): generate_reading_history(rng, str(size), size)
        for size in (1, 7, 60, 90, 120, 2500)
    }
    readings = [reading for history in histories.values() for reading in history]
    rng.shuffle(readings)
    sessions_df = get_closed_sessions(
        detect_spans(build_reading_timeline(frame(spark, readings)), rule)
    )
    assert to_sorted_tuples(sessions_df, *CLOSED_COLUMNS) == reference_closed_sessions(
        histories, rule
    )


def test_resuming_after_any_reading_matches_reference(spark):
    """Replay one history in three batches: vehicle n gets the first n readings, then one more, then the rest."""
    rule = SessionRule(2, 300, temperatures=True, closed_seq=True)
    history = generate_reading_history(random.Random(8), "", 150)
    histories = {
        str(n): [r._replace(vehicle_id=str(n)) for r in history]
        for n in range(len(history) + 1)
    }
    readings_df = frame(
        spark,
        [
            reading
            for vehicle_history in histories.values()
            for reading in vehicle_history
        ],
    )
    states_df = create_empty_df(spark, DETECTOR_STATE_SCHEMA)
    actual = []
    for operator in ("<", "=", ">"):
        batch_df = readings_df.where(f"seq {operator} INT(vehicle_id)")
        spans_df = stage(
            resume_span_detection(states_df, batch_df, ["seq"], rule), "spans"
        )
        states_df = extract_detector_states(spans_df)
        actual += to_sorted_tuples(get_closed_sessions(spans_df), *CLOSED_COLUMNS)
    assert sorted(actual) == reference_closed_sessions(histories, rule)


def test_debounce_counter_propagates_across_max_blocks_per_key(spark):
    rng = random.Random(1)
    effects = [
        ("v", block, rng.randrange(-2, 3), rng.choice([-5, -4]), 5)
        for block in range(MAX_BLOCKS)
    ]
    entry_counters = accumulate(
        effects[:-1],
        lambda acc, effect: min(max(acc + effect[2], effect[3]), effect[4]),
        initial=0,
    )
    effects_df = frame(
        spark,
        effects,
        f"vehicle_id STRING, {BLOCK_COLUMN} BIGINT, net BIGINT, low BIGINT, high BIGINT",
    )
    assert to_sorted_tuples(
        prefix_scan_block_effects(effects_df, ["vehicle_id"]), BLOCK_COLUMN, "_entry"
    ) == list(enumerate(entry_counters))


def test_unmatched_end_boundary_produces_no_interval(spark):
    timeline = build_reading_timeline(frame(spark, drive("P5 N9 P9")))
    boundaries_df = extract_session_boundaries(
        get_all_sessions(detect_spans(timeline, BATCH_RULE))
    )
    intervals_df = pair_boundaries(
        boundaries_df.where("NOT (session_type = 'charge' AND edge = 'start')")
    )
    assert to_sorted_tuples(
        intervals_df, "session_type", "n", "start_ts", "end_ts"
    ) == [
        ("discharge", 1, timestamp_at(0), timestamp_at(150)),
        ("discharge", 2, timestamp_at(420), timestamp_at(660)),
    ]


def test_union_adds_session_type_and_preserves_duplicates(spark):
    intervals_df = frame(spark, [("v", 1)] * 2, "vehicle_id STRING, n INT")
    union_df = union_session_types(intervals_df, intervals_df.select("n", "vehicle_id"))
    assert (
        to_sorted_tuples(union_df)
        == [("v", 1, "charge")] * 2 + [("v", 1, "discharge")] * 2
    )


@pytest.mark.parametrize("settings", [{"bound": 0}, {"bound": 4, "parking_gap_s": 0}])
def test_session_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SessionRule(**settings)
