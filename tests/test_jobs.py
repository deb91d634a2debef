"""End-to-end tests for the batch jobs and the CLI."""

import pytest

from tests.compare import to_sorted_tuples
from tests.fleet import (
    Reading,
    Write,
    timestamp_at,
    append_parquet_file,
    drive,
    frame,
    line_of,
    write_lines,
)
from voltspan import schemas
from voltspan.cli import main
from voltspan.jobs import backfill
from voltspan.jobs.corrections import CorrectableTelemetry
from voltspan.jobs.incremental import IncrementalSessions
from voltspan.jobs.store import migrate_store, validate_writes
from voltspan.jobs.telemetry import ingest_files, run_batch_job
from voltspan.operators import joins
from voltspan.plans import REPORT_DAYS
from voltspan.sinks.sessions import BoundaryLines, CellTable, SessionTable

FIRST_KEY = "v 2015/05/06 07:00:00"
ONE_DAY = "--first 2015-05-06 --last 2015-05-06"


def test_batch_job_preserves_unrelated_cells_and_is_idempotent(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "day.csv", [*map(line_of, drive("P5 N9")[::-1]), "cut,off"]
    )
    preserved_cells = [
        (FIRST_KEY, "data", "MAXTEMPERATURE", "35", timestamp_at(1)),
        (FIRST_KEY, "data", "MINTEMPERATURE", "junk", timestamp_at(0)),
        (FIRST_KEY, "review", "TYPE", "checked", timestamp_at(0)),
        ("v 2015/5/6 7:00:00", "data", "ENDSOC", "", timestamp_at(0)),
    ]
    replaced_cells = [
        (FIRST_KEY, "data", "MAXTEMPERATURE", "99", timestamp_at(0)),
        (FIRST_KEY, "data", "ENDSOC", "1", timestamp_at(9**9)),
    ]
    table = CellTable(spark, str(tmp_path / "table"))
    table.import_cells(
        frame(spark, preserved_cells + replaced_cells, schemas.SESSION_STORE_SCHEMA)
    )

    result = run_batch_job(
        spark, str(tmp_path / "in"), REPORT_DAYS, table, str(tmp_path / "reports")
    )
    assert to_sorted_tuples(result.quarantine, "line_text", "reason") == [
        ("cut,off", "fields")
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{result.folder}/completeness"), "report"
    ) == [("v : 0.16%",)]
    assert to_sorted_tuples(
        table.sessions(), "row_key", "session_type", "end_soc", "temp_max", "temp_min"
    ) == [
        (FIRST_KEY, "discharge", 55.0, 35, None),
        ("v 2015/05/06 07:02:30", "charge", 63.0, None, None),
    ]
    cells = to_sorted_tuples(table.read())
    assert set(preserved_cells) < set(cells) and len(cells) == len(preserved_cells) + 16

    run_batch_job(
        spark, str(tmp_path / "in"), REPORT_DAYS, table, str(tmp_path / "reports")
    )
    assert to_sorted_tuples(table.read()) == cells


def test_incremental_runs_extend_open_session_and_are_idempotent(spark, tmp_path):
    readings = drive("P6 N9")

    def run_incremental(batch: list[Reading], run_no: int) -> list[tuple]:
        table = IncrementalSessions(spark, str(tmp_path))
        table.extend(frame(spark, batch), run_no)
        return to_sorted_tuples(
            table.read(), "session_no", "start_ts", "end_ts", "first_run"
        )

    assert run_incremental(readings[:10], 1) == [
        (1, timestamp_at(0), timestamp_at(270), 1)
    ]
    assert run_incremental(readings[10:], 2) == [
        (1, timestamp_at(0), timestamp_at(180), 1),
        (2, timestamp_at(180), timestamp_at(420), 2),
    ]
    assert run_incremental(readings[10:], 2) == [
        (1, timestamp_at(0), timestamp_at(180), 1),
        (2, timestamp_at(180), timestamp_at(420), 2),
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_backfill_deletes_stale_key_when_late_reading_shifts_session_start(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    readings = drive("P5 N4 P1 N6") + drive("P5", "unaffected")
    late_readings = [readings[9]]
    table = backfill.RepairableSessions(spark, str(tmp_path))
    table.build(
        frame(spark, [reading for reading in readings if reading not in late_readings]),
        "punctual",
    )
    readings += drive("P5 N9", "unaffected")[5:]

    changes_df = table.repair(
        frame(spark, readings), frame(spark, late_readings), "repair"
    )
    assert to_sorted_tuples(changes_df, "start_ts", "change_kind") == [
        (timestamp_at(0), "update"),
        (timestamp_at(150), "delete"),
        (timestamp_at(300), "insert"),
    ]
    expected_sessions = [
        ("unaffected", timestamp_at(0), timestamp_at(120)),
        ("v", timestamp_at(0), timestamp_at(300)),
        ("v", timestamp_at(300), timestamp_at(450)),
    ]
    assert (
        to_sorted_tuples(table.read(), "vehicle_id", "start_ts", "end_ts")
        == expected_sessions
    )

    assert table.repair(
        frame(spark, readings), frame(spark, late_readings), "repair-again"
    ).isEmpty()
    assert (
        to_sorted_tuples(table.read(), "vehicle_id", "start_ts", "end_ts")
        == expected_sessions
    )


def run_command(command: str, base_dir) -> None:
    main([arg.format(base_dir) for arg in command.split()])


def test_boundary_lines_match_raw_input_without_duplicates_on_rerun(spark, tmp_path):
    lines = list(map(line_of, drive("P5 N9")))
    write_lines(
        tmp_path / "in" / "day.csv", [lines[13] + ",x", lines[5] + ",x", *lines]
    )
    for _ in range(2):
        run_command(
            f"batch {{0}}/in {{0}}/table {{0}}/reports {ONE_DAY} --boundary-lines {{0}}/lines",
            tmp_path,
        )
    assert to_sorted_tuples(
        BoundaryLines(spark, f"{tmp_path}/lines").read(),
        "session_type",
        "n",
        "edge",
        "line_text",
    ) == [
        ("charge", 1, "end", lines[13] + ",x"),
        ("charge", 1, "start", lines[5]),
        ("discharge", 1, "end", lines[5]),
        ("discharge", 1, "start", lines[0]),
    ]


def test_preview_preserves_line_order_across_file_splits(spark, tmp_path):
    lines = ["id,header", "", *map(line_of, drive("P30")[::-1])]
    write_lines(tmp_path / "in" / "long.csv", lines)
    write_lines(tmp_path / "in" / "short.csv", ["junk"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        run_command("preview {0}/in --lines 8 --output {0}/out", tmp_path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [
        row[1:] for row in to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"))
    ] == [
        (1, "id", "id,header", "fields"),
        (2, "", "", "fields"),
        *((pos, "v", lines[pos - 1], None) for pos in range(3, 9)),
        (1, "junk", "junk", "fields"),
    ]


def test_date_filter_prunes_partitions_of_ingested_readings(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "days.csv",
        [line_of(Reading(0, "v", timestamp_at(seconds))) for seconds in (0, 86_400)],
    )
    result = ingest_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    (other_partition_file,) = tmp_path.glob("out/*/reading_date=2015-05-07/*.parquet")
    other_partition_file.write_text("deliberately made unreadable")
    assert to_sorted_tuples(
        result.readings.where("reading_date = '2015-05-06'"), "ts"
    ) == [(timestamp_at(0),)]


def test_clock_repair_interpolates_between_valid_timestamps(
    spark, tmp_path, either_way
):
    arrival_offset, reset_offset = 1_000, -(10**8)
    reported_offsets = [
        reset_offset,
        0,
        *[30] * 9,
        *[60] * 10,
        105,
        arrival_offset + 1,
        reset_offset,
        arrival_offset - 30 * 86_400,
        reset_offset,
    ]
    lines = [
        (
            1,
            line_no,
            timestamp_at(arrival_offset),
            line_of(Reading(0, "v", timestamp_at(offset))),
        )
        for line_no, offset in enumerate(reported_offsets, 1)
    ]
    append_parquet_file(
        tmp_path / "in",
        [*lines, (1, 99, timestamp_at(arrival_offset), "cut,off")],
        schemas.TELEMETRY_LINES_SCHEMA,
    )
    run_command(
        "repair-clocks {0}/in {0}/readings {0}/quarantine --output {0}/faults", tmp_path
    )
    readings_df, quarantine_df, faults_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("readings", "quarantine", "faults")
    )
    assert to_sorted_tuples(faults_df, "line_no", "fault", "repaired_ts") == [
        (1, "reset", None),
        *((12 + k, "stuck", timestamp_at(60 + 45 * k // 10)) for k in range(1, 10)),
        (23, "reset", timestamp_at(135)),
        (24, "reset", timestamp_at(165)),
        (26, "reset", timestamp_at(reported_offsets[24] + 30)),
    ]
    quarantined_rows = to_sorted_tuples(quarantine_df, "line_no", "line_text", "reason")
    assert quarantined_rows == [(1, lines[0][3], "clock"), (99, "cut,off", "fields")]
    assert to_sorted_tuples(
        readings_df.where("line_no IN (2, 13)"), "ts", "stated_ts"
    ) == [(timestamp_at(0), timestamp_at(0)), (timestamp_at(64), timestamp_at(60))]
    assert readings_df.count() == len(reported_offsets) - 1


def test_corrections_recover_line_exactly_once_after_interrupted_replay(
    spark, tmp_path, monkeypatch
):
    line_texts = list(map(line_of, drive("P5 N4 P1 N6")))
    lines = [
        (1, line_no, timestamp_at(999), "cut,off" if line_no in (10, 17) else text)
        for line_no, text in enumerate([*line_texts, ""], 1)
    ]
    corrections = [
        (1, 1, 10, "junk"),
        (2, 1, 10, line_texts[9]),
        (3, 1, 17, line_texts[0]),
        (4, 1, 17, None),
        (5, 1, 1, line_texts[9]),
    ]
    telemetry = CorrectableTelemetry(spark, f"{tmp_path}/table")
    telemetry.load(frame(spark, lines, schemas.TELEMETRY_LINES_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(telemetry.sessions, "repair", None)
        telemetry.replay(
            frame(spark, corrections, schemas.LINE_CORRECTIONS_SCHEMA), "cut-short"
        )

    append_parquet_file(tmp_path / "in", lines, schemas.TELEMETRY_LINES_SCHEMA)
    append_parquet_file(
        tmp_path / "offers", corrections * 2, schemas.LINE_CORRECTIONS_SCHEMA
    )
    for run_no, expected_changes in enumerate(
        [
            [
                (timestamp_at(0), "update", 1),
                (timestamp_at(150), "delete", 1),
                (timestamp_at(300), "insert", 1),
            ],
            [],
        ]
    ):
        run_command(
            f"correct {{0}}/in {{0}}/offers {{0}}/table --output {{0}}/{run_no}",
            tmp_path,
        )
        assert (
            to_sorted_tuples(
                spark.read.parquet(f"{tmp_path}/{run_no}"),
                "start_ts",
                "change_kind",
                "recovered_lines",
            )
            == expected_changes
        )
        assert to_sorted_tuples(telemetry.sessions.read(), "start_ts", "end_ts") == [
            (timestamp_at(0), timestamp_at(300)),
            (timestamp_at(300), timestamp_at(450)),
        ]
        assert to_sorted_tuples(telemetry.quarantine.read(), "line_no", "reason") == [
            (17, "fields")
        ]
        assert telemetry.readings().count() == 16


def test_cli_combines_charges_and_discharges(spark, tmp_path):
    for name in ("charges", "discharges"):
        append_parquet_file(tmp_path / name, [(name,)], "vehicle_id STRING")
    run_command("combine {0}/charges {0}/discharges --output {0}/out", tmp_path)
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [
        ("charges", "charge"),
        ("discharges", "discharge"),
    ]


def test_validation_accounts_for_every_write(spark, tmp_path):
    invalid_write = Write(2, end_ts=None, end_soc=None)
    log_df = frame(
        spark,
        [
            Write(1, end_ts=timestamp_at(-1), end_soc=255.0),
            invalid_write,
            invalid_write,
        ],
        schemas.SESSION_LOG_SCHEMA,
    )
    valid_df, rejected_df = validate_writes(
        log_df, str(tmp_path / "valid"), str(tmp_path / "rejected")
    )
    assert to_sorted_tuples(valid_df, "put_id") == [(1,)]
    assert to_sorted_tuples(rejected_df, "put_id", "reason", "copies") == [
        (2, "end_ts", 2)
    ]


def test_migration_merges_key_formats_and_quarantines_under_original_key(
    spark, tmp_path
):
    def make_cells(
        start_time: str, offset_seconds: int, **overrides: str
    ) -> list[tuple]:
        row = {
            "ID": "v",
            "TYPE": "charge",
            "STARTTIME": start_time,
            "ENDTIME": "2015/5/6 7:16:59",
        }
        row |= {"STARTSOC": "67", "ENDSOC": "69", "DURATION": "-16"} | overrides
        return [
            (f"v {start_time}", "data", qualifier, value, timestamp_at(offset_seconds))
            for qualifier, value in row.items()
        ]

    cells = make_cells("2015/05/06 7:00:00", 0, MAXTEMPERATURE="35") + make_cells(
        "2015/5/6 7:00:00", 1, ENDSOC="70"
    )
    cells += make_cells("2015/2/30 7:00:00", 2)
    target_path = str(tmp_path / "sessions")
    quarantine_path = str(tmp_path / "quarantine")
    migrated_df = migrate_store(
        frame(spark, cells, schemas.SESSION_STORE_SCHEMA), target_path, quarantine_path
    )
    columns = ("row_key", "duration_min", "soc_delta", "temp_max", "old_rows")
    assert to_sorted_tuples(migrated_df, *columns) == [(FIRST_KEY, 16, 3.0, 35, 2)]
    quarantine_df = spark.read.parquet(quarantine_path)
    assert to_sorted_tuples(quarantine_df, "row_key", "reason") == [
        ("v 2015/2/30 7:00:00", "STARTTIME")
    ]


def test_cli_stream_and_batch_jobs_write_to_same_table(spark, tmp_path, capsys):
    write_lines(tmp_path / "in" / "day.csv", map(line_of, drive("P6 N11")))
    input_path, checkpoint_path, table_path, quarantine_path, reports_path = (
        str(tmp_path / name) for name in ("in", "c", "t", "q", "r")
    )
    main(
        [
            "stream",
            input_path,
            checkpoint_path,
            table_path,
            quarantine_path,
            "--until-caught-up",
        ]
    )
    main(
        [
            "batch",
            input_path,
            table_path,
            reports_path,
            "--first",
            "2015-05-06",
            "--last",
            "2015-05-06",
        ]
    )
    assert "v : 0.59%" in capsys.readouterr().out
    sessions = to_sorted_tuples(
        SessionTable(spark, table_path).read(), "session_type", "temp_max", "written_by"
    )
    assert sessions == [("charge", None, "batch"), ("discharge", 46, "both")]

    main(["vehicles", checkpoint_path, "--output", str(tmp_path / "vehicles")])
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "vehicles")), "mode", "counter"
    ) == [("charge", -5)]


def test_cli_runs_query_by_name(spark, small_archive, tmp_path):
    main(
        ["query", "preview_readings", small_archive, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


@pytest.mark.parametrize(
    "command, kind, rows",
    [
        (f"extend {{0}}/in {{0}}/table 1 {ONE_DAY}", "incremental_sessions", 2),
        (f"roll-up {{0}}/in {{0}}/table {ONE_DAY}", "hourly_rollup", 1),
        (
            "watch hourly_completeness {0}/in {0}/state {0}/table --until-caught-up",
            "hourly_completeness",
            2,
        ),
    ],
)
def test_cli_builds_compacts_and_reads_tables_from_typed_readings(
    spark, tmp_path, command, kind, rows
):
    append_parquet_file(
        tmp_path / "in", [*drive("P5 N9"), Reading(99, "v", timestamp_at(86_400))]
    )
    run_command(command, tmp_path)
    main(["compact", kind, str(tmp_path / "table")])
    main(["read", kind, str(tmp_path / "table"), "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows
