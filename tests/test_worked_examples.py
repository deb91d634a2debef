"""Tests comparing queries with hand-calculated results, using boundary values for each threshold."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import count

import pytest

from tests.compare import to_sorted_tuples
from tests.fleet import Reading, Write, timestamp_at, drive, line_of, write_archive
from voltspan.plans.catalog import QUERIES

HOUR, DAY = 3_600, 86_400
PUT_IDS = count()

# Time offsets are relative to Wednesday, 6 May 2015, 07:00.
MIDNIGHT = 17 * HOUR
WEDNESDAY = date(2015, 5, 6)
THURSDAY = date(2015, 5, 7)


def make_session_log(*sessions: tuple, vehicle_id: str = "v") -> list[Write]:
    """Build log records from (type, start hour, end hour, start SOC, end SOC[, max temperature]) tuples."""
    return [
        Write(
            next(PUT_IDS),
            vehicle_id,
            session_type,
            timestamp_at(start * HOUR),
            timestamp_at(end * HOUR),
            *rest,
        )
        for session_type, start, end, *rest in sessions
    ]


def make_readings(*offsets_s: int, **columns: list) -> list[Reading]:
    """Build one vehicle's readings in arrival order from time offsets and per-column overrides."""
    return [
        Reading(seq, "v", timestamp_at(offset_s))._replace(
            **{name: values[seq] for name, values in columns.items()}
        )
        for seq, offset_s in enumerate(offsets_s)
    ]


# A trip, a charge, two overlapping trips, and a charge across midnight.
SAMPLE_DAY_LOG = make_session_log(
    ("discharge", 0, 1, 50, 30, 101),
    ("charge", 1, 2.5, 30, 90, 40),
    ("discharge", 8.5, 10, 89, 59, 45),
    ("discharge", 8.75, 11, 60, 19, 45),
    ("charge", 16.5, 18.5, 20, 100, 100),
)

# Ten driving readings (two braking, one stop of exactly 30 minutes), twelve charging readings, then more driving.
SAMPLE_DRIVE = drive("P7 N2 P1 N12 P11", steps={6: 1_800, 12: 300, 13: 301})

EXAMPLES = {
    "charge_cycles": (
        {"session_log": SAMPLE_DAY_LOG},
        [
            ("v", timestamp_at(HOUR), 90, timestamp_at(16.5 * HOUR), 2, 13_500, 71),
            ("v", timestamp_at(16.5 * HOUR), 100, None, 0, 0, 0),
        ],
    ),
    "concurrent_charging": (
        {
            "session_log": make_session_log(
                ("charge", 0.5, 1.5, 0, 9), ("charge", 0.75, 1.25, 0, 9)
            )
            + make_session_log(
                ("charge", 0, 0.5, 0, 9), ("charge", 1.25, 2, 0, 9), vehicle_id="w"
            )
        },
        [
            (timestamp_at(0), 1, timestamp_at(0), 3_600),
            (timestamp_at(HOUR), 2, timestamp_at(1.25 * HOUR), 4_500),
        ],
    ),
    "daily_vehicle_usage": (
        {"session_log": SAMPLE_DAY_LOG},
        [
            ("v", WEDNESDAY, "charge", 2, 7_200, 80),
            ("v", WEDNESDAY, "discharge", 3, 17_100, 91),
            ("v", THURSDAY, "charge", 1, 5_400, 60),
        ],
    ),
    "drain_rate_trend": (
        {
            "session_log": make_session_log(
                *(
                    ("discharge", 24 * day, 24 * day + 1, 90, 80 - 2 * day)
                    for day in range(10)
                )
            )
        },
        [("v", 10, 19, 2)],
    ),
    "equivalent_full_cycles": (
        {
            "session_log": SAMPLE_DAY_LOG
            + make_session_log(
                ("discharge", 112.5, 114, 29, 20), ("discharge", 113, 114, 60, 10)
            )
        },
        [("v", date(2015, 5, 4), 1, 1, 1), ("v", date(2015, 5, 11), 0.5, 1, 1.5)],
    ),
    "fleet_usage_totals": (
        {
            "session_log": [
                Write(1, end_ts=timestamp_at(119)),
                Write(
                    2,
                    start_ts=timestamp_at(MIDNIGHT),
                    end_ts=timestamp_at(MIDNIGHT + 119),
                ),
            ]
        },
        [
            ("2015-05", "discharge", 2, 1, 2, 20),
            ("2015-05-06", "discharge", 1, 1, 1, 10),
            ("2015-05-07", "discharge", 1, 1, 1, 10),
            ("all", "discharge", 2, 1, 2, 20),
        ],
    ),
    "hottest_sessions": (
        {"session_log": SAMPLE_DAY_LOG},
        [
            (
                WEDNESDAY,
                "charge",
                1,
                "v",
                timestamp_at(16.5 * HOUR),
                timestamp_at(18.5 * HOUR),
                100,
            ),
            (
                WEDNESDAY,
                "charge",
                2,
                "v",
                timestamp_at(HOUR),
                timestamp_at(2.5 * HOUR),
                40,
            ),
            (
                WEDNESDAY,
                "discharge",
                1,
                "v",
                timestamp_at(8.5 * HOUR),
                timestamp_at(10 * HOUR),
                45,
            ),
            (
                WEDNESDAY,
                "discharge",
                2,
                "v",
                timestamp_at(8.75 * HOUR),
                timestamp_at(11 * HOUR),
                45,
            ),
        ],
    ),
    "low_soc_risk": (
        {
            "session_log": make_session_log(
                ("discharge", 0, 1, 15, 9),
                ("discharge", 1, 2, 19, 10),
                ("charge", 2, 3, 100, 100),
            )
        },
        [("v", 10, 2, 1 - 0.5**20), ("v", 90, 1, 0)],
    ),
    "overlapping_sessions": (
        {"session_log": SAMPLE_DAY_LOG},
        [("v", timestamp_at(8.5 * HOUR), timestamp_at(11 * HOUR), 2, 4_500, False)],
    ),
    "parked_soc_loss": ({"session_log": SAMPLE_DAY_LOG}, [("v", 1, 6 * HOUR, 1, 4)]),
    "weekly_usage_profile": (
        {"session_log": SAMPLE_DAY_LOG},
        [
            ("charge", 3, 8, 1, 0.5, 30, 5_400),
            ("charge", 3, 23, 1, 0.5, 20, 7_200),
            ("discharge", 3, 7, 1, 1 / 3, 50, 3_600),
            ("discharge", 3, 15, 2, 2 / 3, 74.5, 6_750),
        ],
    ),
    "vehicle_timeline": (
        {
            "session_log": make_session_log(
                ("discharge", 0, 50, 9, 0),
                ("charge", 1, 2, 0, 9),
                ("charge", 51, 52, 0, 9),
            )
        },
        [
            (
                "v",
                timestamp_at(0),
                timestamp_at(HOUR),
                HOUR,
                "discharge",
                timestamp_at(0),
            ),
            (
                "v",
                timestamp_at(HOUR),
                timestamp_at(2 * HOUR),
                HOUR,
                "charge",
                timestamp_at(HOUR),
            ),
            (
                "v",
                timestamp_at(2 * HOUR),
                timestamp_at(50 * HOUR),
                2 * DAY,
                "discharge",
                timestamp_at(0),
            ),
            ("v", timestamp_at(50 * HOUR), timestamp_at(51 * HOUR), HOUR, "idle", None),
            (
                "v",
                timestamp_at(51 * HOUR),
                timestamp_at(52 * HOUR),
                HOUR,
                "charge",
                timestamp_at(51 * HOUR),
            ),
        ],
    ),
    "sign_runs": (
        {
            "readings": make_readings(
                0, DAY, DAY, DAY + 1, current_a=[0.0, -0.0, -1.0, 1.0]
            )
        },
        [
            ("v", 1, 1, 2, 0, timestamp_at(0), 50, timestamp_at(DAY)),
            ("v", 2, -1, 1, 2, timestamp_at(DAY), 50, timestamp_at(DAY)),
            ("v", 3, 1, 1, 3, timestamp_at(DAY + 1), 50, timestamp_at(DAY + 1)),
        ],
    ),
    "parking_gaps": (
        {
            "readings": SAMPLE_DRIVE
            + drive("P7", "w", {6: 1_799})
            + drive("P7", "x", {4: 1_800})
        },
        [("v", timestamp_at(150), timestamp_at(1_950), 30, 55, 56)],
    ),
    "readings_with_session": (
        {"readings": drive("N1 P6")},
        [
            ("v", 1, 0, timestamp_at(0), 50, None, None, None, None),
            *(
                (
                    "v",
                    i + 1,
                    i,
                    timestamp_at(30 * i),
                    50 + i,
                    1,
                    "discharge",
                    30 * i - 30,
                    i - 1,
                )
                for i in range(1, 7)
            ),
        ],
    ),
    "session_amp_hours": (
        {"readings": SAMPLE_DRIVE},
        [
            ("v", 1, "discharge", timestamp_at(0), 270, 600 / HOUR, 2_100 / HOUR),
            ("v", 2, "charge", timestamp_at(2_070), 600, 6_000 / HOUR, 0),
            ("v", 3, "discharge", timestamp_at(2_971), 300, 0, 3_000 / HOUR),
        ],
    ),
    "braking_pulses": (
        {"readings": SAMPLE_DRIVE},
        [
            ("v", 1, timestamp_at(0), 10, 1, 2, 2, -10),
            ("v", 3, timestamp_at(2_971), 11, 0, 0, 0, None),
        ],
    ),
    "pack_capacity_estimate": (
        {"readings": drive("N20 P9 N21", steps={30: 270}) + drive("N20", "w")},
        [("v", 2, 10)],
    ),
    "debounce_sweep": (
        {"readings": drive("P3 N3", steps={3: 240})},
        [
            (1, "charge", 1, 1, 1, 1),
            (1, "discharge", 1, 1, 5, 0),
            (2, "discharge", 1, 1, 6, 0),
        ],
    ),
    "parking_threshold_sweep": (
        {"readings": drive("P8 N11", steps={6: 1_800, 7: 300})},
        [
            (5, 3, 2, 1, 2),
            (15, 2, 1, 0, 7),
            (30, 2, 1, 0, 7),
            (60, 1, 0, 0, 38),
            (120, 1, 0, 0, 38),
        ],
    ),
    "batch_stream_reconciliation": (
        {"readings": SAMPLE_DRIVE},
        [
            (
                "v",
                1,
                "discharge",
                timestamp_at(0),
                timestamp_at(2_070),
                2,
                270,
                0,
                1_800,
                False,
            ),
            (
                "v",
                2,
                "charge",
                timestamp_at(2_070),
                timestamp_at(2_971),
                1,
                901,
                0,
                0,
                True,
            ),
            (
                "v",
                3,
                "discharge",
                timestamp_at(2_971),
                timestamp_at(3_271),
                0,
                0,
                0,
                300,
                False,
            ),
        ],
    ),
    "count_by_vehicle": (
        {
            "readings": make_readings(
                9, 5, 0, current_a=[-0.0, -1.0, None], temp_min=[None, 1, None]
            )
            + [Reading(7, "w", None), Reading(8, None, timestamp_at(0))]
        },
        [
            ("v", 3, 2, 1, 1, timestamp_at(5), timestamp_at(9)),
            ("w", 1, 0, 0, 0, None, None),
        ],
    ),
    "latest_reading": (
        {"readings": make_readings(9, 9, 5, soc=[3.0, 2.0, 1.0])},
        [("v", 1, timestamp_at(9), 2)],
    ),
    "dedupe_readings": (
        {
            "readings": make_readings(
                0,
                0,
                1,
                1,
                current_a=[-0.0, 0.0, 1.0, 1.0],
                temp_max=[None, None, 5, None],
            )
        },
        [
            ("v", timestamp_at(0), 1, 0, 50, None, 20, 2, False),
            ("v", timestamp_at(1), 3, 1, 50, None, 20, 2, True),
        ],
    ),
    "resample_readings": (
        {"readings": make_readings(1, 60, 60, soc=[1.0, 2.0, 3.0])},
        [
            ("v", timestamp_at(30), 29, 10, 1, 30, 20),
            *(
                ("v", timestamp_at(60 + age), age, 10, 3, 30, 20)
                for age in range(0, 300, 30)
            ),
        ],
    ),
    "daily_completeness": (
        {"readings": make_readings(0, 29, 30, MIDNIGHT)},
        [
            ("v", WEDNESDAY, 3, 3 / 28.8, 2, 2 / 28.8, MIDNIGHT - 30),
            ("v", THURSDAY, 1, 1 / 28.8, 1, 1 / 28.8, DAY),
        ],
    ),
    "completeness_by_period": (
        {
            "readings": make_readings(MIDNIGHT - 1, MIDNIGHT),
            "report_periods": [
                (1, date(2015, 4, 30), WEDNESDAY),
                (2, WEDNESDAY, THURSDAY),
                (3, THURSDAY, WEDNESDAY),
            ],
        },
        [(1, "v", 1, 20_160, 1 / 201.6), (2, "v", 2, 5_760, 2 / 57.6)],
    ),
    "expected_samples": (
        {
            "readings": make_readings(0, 30, -2_000 * DAY),
            "report_periods": [
                (1, WEDNESDAY, THURSDAY),
                (2, THURSDAY, THURSDAY),
                (3, None, THURSDAY),
            ],
        },
        [
            (1, WEDNESDAY, THURSDAY, 5_760, 1, 2),
            (2, THURSDAY, THURSDAY, 2_880, 0, None),
            (3, None, THURSDAY, None, 0, None),
        ],
    ),
    "reporting_gaps": (
        {"readings": make_readings(0, 59, 119, 238, soc=[9.0, 8.0, 6.0, 7.0])},
        [
            ("v", timestamp_at(59), timestamp_at(119), 60, 1, -2),
            ("v", timestamp_at(119), timestamp_at(238), 119, 2, 1),
        ],
    ),
    "silent_vehicles": (
        {
            "readings": [
                *make_readings(MIDNIGHT - 2 * DAY - 1, MIDNIGHT + DAY),
                Reading(9, "x", timestamp_at(MIDNIGHT - 2 * DAY)),
            ],
            "session_log": make_session_log(("charge", -99, -98, 0, 9), vehicle_id="w"),
        },
        [
            ("v", timestamp_at(MIDNIGHT - 2 * DAY - 1), timestamp_at(MIDNIGHT + DAY)),
            ("w", timestamp_at(-98 * HOUR), None),
        ],
    ),
    "late_readings_report": (
        {"readings": make_readings(3_601, 3_601, 1, 0)},
        [("v", 4, 2, 1, 3_601, 3_600.5)],
    ),
    "soc_jumps": (
        {
            "readings": make_readings(
                0, 30, 40, 90, 151, soc=[50.0, 55.0, 255.0, 49.5, 99.0]
            )
        },
        [
            (2, "v", timestamp_at(40), 255, timestamp_at(30), 55, "range"),
            (3, "v", timestamp_at(90), 49.5, timestamp_at(30), 55, "jump"),
        ],
    ),
    "frozen_sensor_runs": (
        {
            "readings": make_readings(
                *range(9), 300, *range(400, 409), 699, soc=[1.0] * 10 + [2.0] * 10
            )
        },
        [("v", timestamp_at(0), timestamp_at(300), 10, 10, 1)],
    ),
    "overheat_episodes": (
        {
            "readings": make_readings(
                0, 10, 300, 601, 602, 603, temp_max=[45, 215, 47, 46, 44, 45]
            )
        },
        [
            ("v", 1, timestamp_at(0), timestamp_at(300), 47, 2, 0),
            ("v", 2, timestamp_at(601), timestamp_at(601), 46, 1, 0),
            ("v", 3, timestamp_at(603), timestamp_at(603), 45, 1, 0),
        ],
    ),
    "temperature_spread_ranking": (
        {
            "readings": make_readings(*range(20), temp_max=range(21, 41))
            + [
                Reading(90, "w", timestamp_at(0), temp_max=39),
                Reading(91, "x", timestamp_at(0)),
                Reading(92, "x", timestamp_at(0), temp_min=-40),
            ]
        },
        [("v", 20, 10.5, 19, 1), ("w", 1, 19, 19, 1), ("x", 1, 10, 10, 3)],
    ),
    "soc_temperature_exposure": (
        {
            "readings": make_readings(
                0,
                300,
                601,
                611,
                soc=[100.0, 90.0, 9.5, 255.0],
                temp_max=[34, 30, -1, 30],
            )
        },
        [("v", 0, -5, 1, 10), ("v", 90, 30, 2, 300)],
    ),
    "file_quality_report": (
        {
            "telemetry_lines": [
                *(
                    (1, line_no, timestamp_at(10), line_of(reading))
                    for line_no, reading in enumerate(make_readings(0, 30, 0), 1)
                ),
                (2, 1, timestamp_at(10), line_of(Reading(0, "v", timestamp_at(30)))),
                (3, 1, timestamp_at(10), "cut,off"),
            ]
        },
        [
            (1, 3, 3, 0, 1, 1, timestamp_at(0), timestamp_at(30), 10),
            (2, 1, 1, 0, 1, 1, timestamp_at(30), timestamp_at(30), -20),
            (3, 1, 0, 1, 0, 0, None, None, None),
        ],
    ),
    "preview_readings": (
        {
            "telemetry_lines": [
                (1, 2, timestamp_at(9), ""),
                (1, 1, timestamp_at(9), " a,b"),
            ]
            + [(2, line_no, timestamp_at(0), str(line_no)) for line_no in range(1, 12)]
        },
        [
            (1, " a", " a,b"),
            (2, "", ""),
            *((line_no + 2, str(line_no), str(line_no)) for line_no in range(1, 9)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    archives = {
        name: write_archive(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in EXAMPLES
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda name: to_sorted_tuples(QUERIES[name](spark, archives[name])),
                name,
            )
            for name in archives
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    actual_rows = results[name].result()
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in actual_rows
    ]
    assert approx_rows == EXAMPLES[name][1]
