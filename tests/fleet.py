"""Test data builders. All vehicles, values and malformed lines are synthetic."""

import math
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from voltspan import schemas
from voltspan.sources.archive import TABLE_SCHEMAS

START = datetime(2015, 5, 6, 7)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


class Reading(NamedTuple):
    seq: int
    vehicle_id: str | None
    ts: datetime | None
    current_a: float | None = 10.0
    soc: float | None = 50.0
    temp_max: int | None = 30
    temp_min: int | None = 20


class Write(NamedTuple):
    put_id: int
    vehicle_id: str = "v"
    session_type: str = "discharge"
    start_ts: datetime | None = START
    end_ts: datetime | None = START + timedelta(minutes=10)
    start_soc: float | None = 60.0
    end_soc: float | None = 50.0
    temp_max: int | None = None
    temp_min: int | None = None


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=int(seconds))


def to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[sql_type])
            for i, (name, sql_type) in enumerate(fields)
        }
    )


def frame(
    spark: SparkSession, rows: Sequence[tuple], schema: str = schemas.READINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def append_parquet_file(
    directory: Path, rows: Sequence[tuple], schema: str = schemas.READINGS_SCHEMA
) -> None:
    """Write the rows to a new Parquet file in the directory."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, schema), directory / f"{uuid.uuid4().hex}.parquet"
    )


def drive(
    pattern: str, vehicle_id: str = "v", steps: dict[int, int] | None = None
) -> list[Reading]:
    """Build readings from a run-length pattern such as ``"P5 N9"``: five positive currents, then nine negative.

    Reading i has SOC 50 + i and temperatures 30 + i and 10 + i. Its timestamp is ``steps[i]`` seconds
    (default: 30) after the previous reading.
    """
    currents = [
        {"P": 10.0, "N": -10.0}[run[0]]
        for run in pattern.split()
        for _ in range(int(run[1:]))
    ]
    readings, seconds = [], -30
    for i, current in enumerate(currents):
        seconds += (steps or {}).get(i, 30)
        readings.append(
            Reading(
                i, vehicle_id, timestamp_at(seconds), current, 50.0 + i, 30 + i, 10 + i
            )
        )
    return readings


def line_of(reading: Reading, changes: dict[int, str] | None = None) -> str:
    """Serialize a reading as a telemetry line, overriding fields by index with ``changes``."""
    ts = reading.ts or START
    fields = {
        0: reading.vehicle_id,
        2: reading.current_a,
        3: reading.soc,
        12: reading.temp_max,
        15: reading.temp_min,
        20: f"1999/1/1 {ts.hour}:{ts:%M:%S}" if reading.ts else "",
        22: ts.year,
        23: ts.month,
        24: ts.day,
    } | (changes or {})
    return ",".join(
        "" if fields.get(i, 0) is None else str(fields.get(i, 0)) for i in range(25)
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def generate_reading_history(
    rng: random.Random, vehicle_id: str, size: int, start: datetime = START
) -> list[Reading]:
    """Generate valid, time-ordered readings with run lengths, gaps and values near every threshold."""
    readings = []
    ts = start
    sign = 1
    soc = 50.0
    temp_max = 42
    while len(readings) < size:
        sign, is_frozen = -sign, rng.random() < 0.15
        for _ in range(rng.choice([1, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 25])):
            if rng.random() < 0.12:
                ts += timedelta(
                    seconds=rng.choice([59, 60, 61, 299, 300, 301, 1799, 1800, 7200])
                )
            else:
                ts += timedelta(seconds=rng.choice([0, 1, 30, 30, 30, 30]))
            ts += timedelta(seconds=rng.choice([43199, 43200]) * (rng.random() < 0.004))
            if not is_frozen:
                soc = min(
                    max(soc - sign * rng.choice([0, 0.5, 1, 2, 5, 5.5, -1]), 0.0), 100.0
                )
                temp_max = min(
                    max(temp_max + rng.choice([-3, -1, 0, 0, 0, 0, 0, 1, 3]), 38), 48
                )
            reading = Reading(
                len(readings), vehicle_id, ts, sign * 20.0, soc, temp_max, temp_max - 4
            )
            if not is_frozen and rng.random() < 0.1:
                faults = [
                    ("temp_max", None),
                    ("temp_max", 215),
                    ("temp_min", None),
                    ("temp_min", -40),
                ]
                faults += [
                    ("temp_max", -1),
                    ("soc", 255.0),
                    ("current_a", -0.0),
                    ("current_a", -1000.0),
                ]
                reading = reading._replace(**dict([rng.choice(faults)]))
            readings.append(reading)
    return readings[:size]


def _generate_edge_case_readings(rng: random.Random) -> list[Reading]:
    """Generate unusual IDs, late and invalid rows, and a hot-key vehicle with a stuck clock and many duplicates."""
    base_ts = datetime(2015, 5, 4, 21)
    hot_readings = generate_reading_history(rng, "007", 1200, base_ts)
    hot_readings[400:600] = [
        reading._replace(ts=hot_readings[400].ts) for reading in hot_readings[400:600]
    ]
    sent = hot_readings + generate_reading_history(
        rng, "daylight saving", 90, datetime(2015, 3, 8, 1, 50)
    )
    for vehicle_id in (
        "7",
        " 7",
        "",
        "ev7",
        "EV7",
        "車",
        "o'neil",
        *map(str, range(10, 16)),
    ):
        start = base_ts + timedelta(hours=rng.choice([0, 2, 26, 38, 50, 73, 100]))
        sent += generate_reading_history(
            rng, vehicle_id, rng.choice([1, 4, 100, 130]), start
        )
    sent.sort(
        key=lambda r: r.ts
        + timedelta(seconds=rng.choice([40, 4000, 90000]) * (rng.random() < 0.04))
    )
    received = []
    for i, reading in enumerate(sent):
        reading = reading._replace(seq=2**40 + 3 * i)
        if rng.random() < 0.03:
            defects = [
                ("vehicle_id", None),
                ("ts", None),
                ("current_a", None),
                ("current_a", math.nan),
            ]
            defects += [("current_a", -math.inf), ("soc", None), ("soc", math.inf)]
            reading = reading._replace(
                **dict([rng.choice([*defects, ("ts", datetime(2010, 1, 1))])])
            )
        received += [reading] * rng.choice([1] * 20 + [2, 3])
    received += [
        next(r for r in received[900:] if r.vehicle_id == "007" and r.current_a == -20)
    ] * 150
    rng.shuffle(received)
    return received


def _generate_edge_case_lines(
    rng: random.Random, readings: list[Reading]
) -> list[tuple]:
    overrides = [
        {0: ""},
        {2: "1e999"},
        {2: " 1"},
        {2: "1E-3"},
        {3: "５"},
        {3: ".5"},
        {12: "2147483648"},
    ]
    overrides += [
        {15: "+7"},
        {20: "7:25:13"},
        {20: "x 24:00:00"},
        {20: "x 7:25:60"},
        {20: "x 07:25:13 y"},
    ]
    overrides += [
        {22: "15"},
        {23: "05"},
        {23: "2", 24: "30"},
        {24: "6,extra"},
        {1: "shift,ed"},
    ]
    lines = []
    for i, reading in enumerate(sorted(readings, key=lambda r: r.seq)):
        text = line_of(reading, rng.choice(overrides) if rng.random() < 0.04 else None)
        text = (
            rng.choice(["", " ", text[:40], '"' + text])
            if rng.random() < 0.01
            else text
        )
        file_no, line_index = divmod(i, 200)
        arrived_at = datetime(2015, 5, 5, 12) + timedelta(hours=6 * (file_no // 2))
        lines.append(
            (
                2**33 - file_no,
                line_index + 1,
                arrived_at,
                _BYTE_ORDER_MARK * (i == 200) + text,
            )
        )
    return lines


def _generate_edge_case_corrections(
    rng: random.Random, lines: list[tuple], readings: list[Reading]
) -> list[tuple]:
    """Generate several corrections for most lines, valid or not. Each is a random reading, malformed text or null."""
    line_keys = [line[:2] for line in lines] * 2 + [(None, 1), (5, None), (5, 5)]
    texts = [*map(line_of, readings), *[None, "cut,off"] * 300]
    corrections = [
        (3 * i, *line_key, rng.choice(texts)) for i, line_key in enumerate(line_keys)
    ]
    return rng.choices(corrections, k=len(corrections))


def _generate_edge_case_writes(rng: random.Random) -> list[Write]:
    writes = []
    for vehicle_id, size in {
        "007": 400,
        "": 40,
        "7": 40,
        "gone": 40,
        "車": 30,
        "once": 1,
    }.items():
        start, soc = datetime(2015, 3, 8, 2, 30), 80.0
        for _ in range(size):
            session_type = "charge" if soc < rng.choice([15, 30, 60]) else "discharge"
            soc_delta = (
                rng.choice([40, 70, 100])
                if session_type == "charge"
                else -rng.choice([0, 0.1, 8, 20.5, 30])
            )
            end_soc = min(max(soc + soc_delta, 0.0), 100.0)
            end = start + timedelta(
                seconds=rng.choice([-90, 0, 59, 600, 1800, 3600, 5407, 90000])
            )
            write = Write(
                0,
                vehicle_id,
                session_type,
                start,
                end,
                soc,
                end_soc,
                rng.choice([40, 41, 215]),
                5,
            )
            updates = [
                {"temp_max": None},
                {"session_type": "charge", "temp_min": None},
                {"end_ts": None},
            ]
            updates += [
                {"start_ts": None},
                {"start_soc": math.nan},
                {"end_soc": None},
                {"end_soc": 255.0},
            ]
            writes += [
                write,
                *(
                    write._replace(**update)
                    for update in rng.sample(updates, rng.choice([0, 0, 0, 2]))
                ),
            ]
            start += timedelta(
                seconds=rng.choice([1800, 1800, 3600, 23400, 36000, 86400])
            )
            soc = max(end_soc - rng.choice([0, 0, 1]), 0.0)
    rng.shuffle(writes)
    writes_with_ids = [
        write._replace(put_id=5 * i - 100) for i, write in enumerate(writes)
    ]
    return writes_with_ids + rng.sample(writes_with_ids, 40)


def _generate_edge_case_cells(
    rng: random.Random, writes: list[Write], readings: list[Reading]
) -> list[tuple]:
    """Generate session cells in two row key formats, with invalid and missing values.

    Also includes stale cells whose row keys collide with new writes.
    """
    cells = []
    for write in writes[:200]:
        if not (write.start_ts and write.end_ts):
            continue
        date_format = rng.choice(["{0.year}/{0.month}/{0.day}", "{0:%Y/%m/%d}"])
        start, end = (
            f"{date_format.format(ts)} {ts.hour}:{ts:%M:%S}"
            for ts in (write.start_ts, write.end_ts)
        )
        values = {
            "ID": write.vehicle_id,
            "TYPE": write.session_type,
            "STARTTIME": start,
            "ENDTIME": end,
        }
        values |= {
            "STARTSOC": write.start_soc,
            "ENDSOC": write.end_soc,
            "DURATION": -5,
            "NOTE": "n",
        }
        values |= {"MAXTEMPERATURE": write.temp_max, "MINTEMPERATURE": write.temp_min}
        for qualifier, value in values.items():
            text = (
                rng.choice(["", "n/a", f" {value}", "1e1"])
                if rng.random() < 0.03
                else str(value)
            )
            family = "review" if rng.random() < 0.02 else "data"
            cells.append((f"{write.vehicle_id} {start}", family, qualifier, text))
    for reading in readings[:1200]:
        if reading.ts and reading.vehicle_id:
            row_key = f"{reading.vehicle_id} {reading.ts:%Y/%m/%d %H:%M:%S}"
            qualifier = rng.choice(["MAXTEMPERATURE", "MINTEMPERATURE", "ENDSOC"])
            cells.append((row_key, "data", qualifier, rng.choice(["33", "-4", "junk"])))
    versions = rng.sample(range(len(cells)), len(cells))
    return [
        (*cell, START + timedelta(milliseconds=ms))
        for cell, ms in zip(cells, versions, strict=True)
    ]


def write_archive(directory: Path, **tables: Sequence[tuple]) -> str:
    """Write each archive table as several Parquet files. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(3):
            append_parquet_file(
                directory / f"{name}.parquet", tables.get(name, [])[part::3], schema
            )
    return str(directory)


def write_empty_archive(directory: Path) -> str:
    return write_archive(directory)


def write_edge_case_archive(directory: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    readings = _generate_edge_case_readings(rng)
    writes = _generate_edge_case_writes(rng)
    unicode_note = "a\N{NO-BREAK SPACE}b \N{LATIN SMALL LETTER E WITH ACUTE} e\N{COMBINING ACUTE ACCENT}"
    notes = [
        f"{_BYTE_ORDER_MARK}a b a",
        "A a,",
        " a  b ",
        "a\tb",
        "",
        "   ",
        "a b",
        unicode_note,
        "b ",
    ] * 3
    period_bounds = [
        None,
        *(date(2015, 5, day) for day in (4, 6, 7)),
        date(2010, 1, 1),
        date(2015, 1, 31),
    ]
    lines = _generate_edge_case_lines(rng, readings)
    return write_archive(
        directory,
        readings=readings,
        telemetry_lines=lines,
        session_log=writes,
        session_store=_generate_edge_case_cells(rng, writes, readings),
        note_lines=[(i // 9, i % 9 + 1, text) for i, text in enumerate(notes)],
        line_corrections=_generate_edge_case_corrections(rng, lines, readings),
        report_periods=[
            (10 * i + j, a, b)
            for i, a in enumerate(period_bounds)
            for j, b in enumerate(period_bounds)
        ],
    )
