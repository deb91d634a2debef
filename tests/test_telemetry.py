"""Tests for reading, validating and counting input lines. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from tests.compare import to_sorted_tuples
from tests.fleet import Reading, drive, frame, line_of, write_lines
from voltspan import schemas
from voltspan.functions.times import DateRange
from voltspan.jobs.telemetry import ingest_files, report_completeness
from voltspan.jobs.words import count_words
from voltspan.operators.completeness import completeness
from voltspan.operators.readings import resample_readings
from voltspan.operators.telemetry import TYPED_COLUMNS, parse_lines
from voltspan.plans import REPORT_DAYS
from voltspan.sources import replay
from voltspan.sources.files import read_lines

EVENT_TIME = datetime(2015, 5, 6, 7, 25, 13)
VALID_READING = Reading(0, "0042", EVENT_TIME, 12.5, 69.0, 35, 27)

# Each case pairs an input line with its rejection reason or the fields that differ from VALID_READING.
CASES = {
    "sound": (line_of(VALID_READING), {}),
    "extra fields": (line_of(VALID_READING) + ",x" * 40_000, {}),
    "padded month and hour": (line_of(VALID_READING, {23: "05", 20: "x 07:25:13"}), {}),
    "words after the clock": (line_of(VALID_READING, {20: "x 7:25:13 PM"}), {}),
    "id with spaces and quotes": (
        line_of(VALID_READING, {0: ' "a" '}),
        {"vehicle_id": ' "a" '},
    ),
    "exponent": (line_of(VALID_READING, {2: "1E-3"}), {"current_a": 0.001}),
    "junk temperature": (line_of(VALID_READING, {12: "abc"}), {"temp_max": None}),
    "fractional temperature": (
        line_of(VALID_READING, {12: "35.0"}),
        {"temp_max": None},
    ),
    "huge temperature": (
        line_of(VALID_READING, {15: "-2147483649"}),
        {"temp_min": None},
    ),
    "short": (line_of(VALID_READING).rpartition(",")[0], "fields"),
    "empty": ("", "fields"),
    "only commas": ("," * 24, "id"),
    "header": (",".join(f"column{i}" for i in range(25)), "time"),
    "clock without a space": (line_of(VALID_READING, {20: "7:25:13"}), "time"),
    "two spaces before the clock": (line_of(VALID_READING, {20: "x  7:25:13"}), "time"),
    "february 30": (line_of(VALID_READING, {23: "2", 24: "30"}), "time"),
    "leap second": (line_of(VALID_READING, {20: "x 23:59:60"}), "time"),
    "empty current": (line_of(VALID_READING, {2: ""}), "current"),
    "overflowing current": (line_of(VALID_READING, {2: "1e999"}), "current"),
    "line separator after a number": (
        line_of(VALID_READING, {2: "1\N{LINE SEPARATOR}"}),
        "current",
    ),
    "not a number": (line_of(VALID_READING, {3: "NaN"}), "soc"),
    "wide digits": (line_of(VALID_READING, {3: "\N{FULLWIDTH DIGIT FIVE}"}), "soc"),
}


@pytest.fixture(scope="module")
def parsed(spark):
    lines_df = frame(
        spark,
        [(case, line) for case, (line, _) in CASES.items()],
        "name STRING, line_text STRING",
    )
    return {row.name: row for row in parse_lines(lines_df).collect()}


@pytest.mark.parametrize("case", CASES)
def test_line_is_parsed_or_rejected_with_reason(parsed, case):
    row, (_, expected) = parsed[case], CASES[case]
    if isinstance(expected, str):
        assert row.reason == expected
    else:
        assert row.reason is None
        assert Reading(
            0, *(row[name] for name in TYPED_COLUMNS)
        ) == VALID_READING._replace(**expected)


def test_ingest_loads_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "nested" / "day.csv", [line for line, _ in CASES.values()]
    )
    result = ingest_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    invalid_cases = sorted(case for case in CASES.values() if isinstance(case[1], str))
    assert to_sorted_tuples(result.quarantine, "line_text", "reason") == invalid_cases
    assert result.readings.where("endswith(source_file, 'day.csv')").count() == len(
        CASES
    ) - len(invalid_cases)


def test_ingested_readings_are_compatible_with_typed_reading_operators(spark, tmp_path):
    readings = drive("P5 N9")
    write_lines(tmp_path / "in" / "day.csv", map(line_of, readings))
    result = ingest_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert to_sorted_tuples(resample_readings(result.readings)) == to_sorted_tuples(
        resample_readings(frame(spark, readings))
    )


def test_restore_files_preserves_lines_across_part_files(spark, monkeypatch):
    monkeypatch.setattr(replay, "MAX_FILE_LINES", 4)
    texts = [
        "\N{ZERO WIDTH NO-BREAK SPACE}marked",
        "",
        '"quoted, \\',
        " ",
        "\N{LINE SEPARATOR}",
    ] * 5
    lines = [
        (file_id, line_no, text)
        for file_id in (-1, 2**40)
        for line_no, text in enumerate(texts, start=1)
    ]
    restored_dir = replay.restore_files(frame(spark, lines, schemas.NOTE_LINES_SCHEMA))
    restored_df = read_lines(spark, restored_dir).selectExpr(
        f"{replay.FILE_ID} AS file_id", "line_text"
    )
    assert to_sorted_tuples(restored_df) == sorted(
        (file_id, text) for file_id, _, text in lines
    )


def test_completeness_is_uncapped_and_rounds_half_up(spark):
    counts = {"full": 8640, "third": 2880, "twice": 17280, "half": 54}
    readings = [
        VALID_READING._replace(vehicle_id=vehicle_id)
        for vehicle_id, count in counts.items()
        for _ in range(count)
    ]
    boundary_timestamps = [
        "2015-05-04 23:59:59",
        "2015-05-05 00:00:00",
        "2015-05-07 23:59:59",
        "2015-05-08 00:00:00",
    ]
    readings += [
        Reading(0, "edges", datetime.fromisoformat(ts)) for ts in boundary_timestamps
    ]
    readings.append(Reading(0, "outside", datetime(2015, 5, 9)))
    assert to_sorted_tuples(
        completeness(frame(spark, readings), REPORT_DAYS), "report"
    ) == [
        ("edges : 0.02%",),
        ("full : 100.00%",),
        ("half : 0.63%",),
        ("third : 33.33%",),
        ("twice : 200.00%",),
    ]


def test_completeness_accepts_custom_date_range_and_sample_rate(spark, tmp_path):
    write_lines(tmp_path / "day.csv", [line_of(VALID_READING), "junk"])
    date_range = DateRange(date(2015, 5, 6), date(2015, 5, 7))
    report_df = report_completeness(
        spark, str(tmp_path / "day.csv"), date_range, samples_per_day=4
    )
    assert to_sorted_tuples(report_df) == [("0042", 1, 8, 12.5, "0042 : 12.50%")]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        DateRange(date(2015, 5, 7), date(2015, 5, 6))


def test_count_words_splits_on_single_spaces_only(spark, tmp_path):
    write_lines(tmp_path / "notes.txt", ["a b a", "A a,", " a  b ", "a\tb", "", "   "])
    counts = dict(count_words(spark, str(tmp_path)).collect())
    assert counts == {"a": 3, "b": 2, "A": 1, "a,": 1, "a\tb": 1, "": 3}
