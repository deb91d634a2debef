"""Tests for the micro-batch output and crash recovery of the streaming jobs."""

import os
import random
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.compare import to_sorted_tuples
from tests.fleet import (
    Reading,
    Write,
    timestamp_at,
    append_parquet_file,
    drive,
    line_of,
    generate_reading_history,
    write_lines,
)
from voltspan import schemas
from voltspan.functions.times import HOUR_S
from voltspan.sinks import keyed
from voltspan.sinks.readings import Quarantine, read_landed
from voltspan.sinks.sessions import SessionFeed, SessionTable
from voltspan.sources.files import stream_table
from voltspan.streaming import alerts, ingest, sessions, totals
from voltspan.streaming.reports import DeliveryReport, LateReadings
from voltspan.streaming.runner import TRIGGER_AVAILABLE_NOW


@pytest.fixture
def feed_to(spark, tmp_path):
    """Return a factory for functions that append input rows and run a job from its checkpoint to process them."""

    def make_feeder(start_query, sink, schema=schemas.READINGS_SCHEMA):
        def feed(*rows):
            if rows:
                append_parquet_file(tmp_path / "in", rows, schema)
            stream_df = stream_table(spark, str(tmp_path / "in"), schema)
            start_query(
                stream_df,
                str(tmp_path / "checkpoint"),
                sink,
                trigger_s=TRIGGER_AVAILABLE_NOW,
            ).awaitTermination()

        return feed

    return make_feeder


def crash_after(sink, method_name: str, run_job) -> None:
    """Call ``run_job`` and inject a failure after the sink write, before Spark commits the micro-batch."""
    original_write = getattr(sink, method_name)

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(sink, method_name, write_and_crash)
        run_job()


def test_session_is_emitted_exactly_once_on_close(spark, tmp_path, feed_to):
    sink = SessionFeed(spark, str(tmp_path / "feed"))
    feed = feed_to(sessions.start_session_stream, sink)
    readings = drive("P6 N11")
    feed(*readings[:16])
    feed(*drive("N3", "other"))
    assert sink.read().isEmpty()

    crash_after(sink, "append", lambda: feed(readings[3], readings[16]))
    feed()
    columns = ("start_ts", "end_ts", "temp_max", "temp_min", "closed_seq")
    assert to_sorted_tuples(sink.read(), *columns) == [
        (timestamp_at(0), timestamp_at(180), 46, 10, 16)
    ]
    assert to_sorted_tuples(
        sessions.read_vehicle_states(spark, str(tmp_path / "checkpoint"))
    ) == [
        ("other", "unknown", -3, None, None, timestamp_at(60), 52.0, 0),
        ("v", "charge", -5, timestamp_at(180), 56.0, timestamp_at(480), 66.0, 1),
    ]


def test_micro_batch_writes_state_only_for_updated_vehicles(spark, tmp_path, feed_to):
    feed = feed_to(
        sessions.start_session_stream, SessionFeed(spark, str(tmp_path / "feed"))
    )
    feed(*(Reading(seq, str(seq), timestamp_at(0)) for seq in range(10_000)))
    feed(Reading(10_000, "7", timestamp_at(30)))
    (state_path,) = tmp_path.glob("checkpoint/vehicles/*.writes/write=*-1")
    assert to_sorted_tuples(
        spark.read.parquet(str(state_path)), "vehicle_id", "saved.counter"
    ) == [("7", 2)]
    assert (
        sessions.read_vehicle_states(spark, str(tmp_path / "checkpoint")).count()
        == 10_000
    )


def test_stream_resumes_with_new_source_and_checkpoint_after_state_migration(
    spark, tmp_path, feed_to
):
    sink = SessionFeed(spark, f"{tmp_path}/feed")
    readings = drive("P6 N11")
    append_parquet_file(tmp_path / "old-in", readings[:16])
    stream_df = stream_table(spark, f"{tmp_path}/old-in", schemas.READINGS_SCHEMA)
    sessions.start_session_stream(
        stream_df, f"{tmp_path}/old", sink, trigger_s=TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    sessions.migrate_state(spark, f"{tmp_path}/old", f"{tmp_path}/checkpoint")
    feed_to(sessions.start_session_stream, sink)(readings[16])
    assert to_sorted_tuples(sink.read(), "start_ts", "end_ts") == [
        (timestamp_at(0), timestamp_at(180))
    ]
    assert to_sorted_tuples(
        sessions.read_vehicle_states(spark, f"{tmp_path}/checkpoint"), "mode"
    ) == [("charge",)]


def test_uneven_micro_batches_with_crash_and_compaction_match_reference(
    spark, tmp_path, feed_to, monkeypatch
):
    monkeypatch.setattr(keyed, "STEPS_PER_COMPACTION", 6)
    rng = random.Random(4)
    histories = [
        generate_reading_history(rng, str(size), size) for size in (40, 150, 400)
    ]
    readings = sorted(
        (reading for history in histories for reading in history),
        key=lambda reading: reading.ts,
    )
    readings = [reading._replace(seq=seq) for seq, reading in enumerate(readings)]
    sink = SessionFeed(spark, str(tmp_path / "feed"))
    feed = feed_to(sessions.start_session_stream, sink)
    for batch_id, (start, end) in enumerate(
        pairwise([0, *sorted(rng.sample(range(1, 590), 19)), 590])
    ):
        append_parquet_file(tmp_path / "in", readings[start:end])
        if batch_id == 11:
            crash_after(sink, "append", feed)
            sink.compact()
        feed()
    columns = (
        "session_no",
        "session_type",
        "start_ts",
        "end_ts",
        "start_soc",
        "end_soc",
        "ended_by",
    )
    assert to_sorted_tuples(
        sink.read(), "vehicle_id", *columns, "temp_max", "temp_min", "closed_seq"
    ) == [
        (vehicle_id, *session)
        for vehicle_id in ("150", "40", "400")
        for session in by_hand.closed_sessions(
            [r for r in readings if r.vehicle_id == vehicle_id], 5, 1800
        )
    ]


def test_reports_record_each_delivery_and_late_reading_exactly_once(spark, tmp_path):
    lines = list(map(line_of, drive("P6 N11")))
    delivery_report = DeliveryReport(spark, f"{tmp_path}/deliveries")
    late_report = LateReadings(spark, f"{tmp_path}/late")

    def run_job() -> None:
        tables = SessionTable(spark, f"{tmp_path}/t"), Quarantine(
            spark, f"{tmp_path}/q"
        )
        options = {
            "trigger_s": TRIGGER_AVAILABLE_NOW,
            "reports": [delivery_report, late_report],
        }
        sessions.start_stream_job(
            spark, f"{tmp_path}/in", f"{tmp_path}/c", *tables, **options
        ).awaitTermination()

    write_lines(tmp_path / "in" / "arrived=1" / "a.csv", lines[:10][::-1])
    run_job()
    write_lines(
        tmp_path / "in" / "arrived=2" / "a.csv",
        [lines[3], lines[3], lines[9], "cut,off"],
    )
    write_lines(tmp_path / "in" / "arrived=3" / "a.csv", lines[10:])
    crash_after(late_report, "append", run_job)
    run_job()
    counts = to_sorted_tuples(
        delivery_report.read(), "batch_id", "received", "late_rows", "sessions_closed"
    )
    assert counts == [(0, 10, 0, 0), (1, 3, 2, 0), (1, 7, 0, 1)]
    assert (
        to_sorted_tuples(
            late_report.with_totals(), "ts", "behind_s", "vehicle_late_rows"
        )
        == [(timestamp_at(90), 180, 2)] * 2
    )
    assert to_sorted_tuples(
        sessions.read_vehicle_states(spark, f"{tmp_path}/c"), "late_rows"
    ) == [(2,)]


def test_running_job_uses_mtime_as_arrival_time_for_unpartitioned_files(
    spark, tmp_path
):
    def deliver_file(name: str, lines: list[str], mtime: int) -> None:
        write_lines(tmp_path / "upload" / name, lines)
        os.utime(tmp_path / "upload" / name, (mtime, mtime))
        (tmp_path / "in" / name).hardlink_to(tmp_path / "upload" / name)

    (tmp_path / "in").mkdir()
    lines = list(map(line_of, drive("P6 N11")))
    deliver_file("b.csv", lines[:10][::-1], 1_000)
    deliver_file("a.csv", [lines[3], "cut,off"], 2_000)
    table = SessionTable(spark, str(tmp_path / "t"))
    quarantine = Quarantine(spark, str(tmp_path / "q"))
    checkpoint = str(tmp_path / "checkpoint")
    query = sessions.start_stream_job(
        spark, str(tmp_path / "in"), checkpoint, table, quarantine, trigger_s=1
    )
    try:
        query.processAllAvailable()
        assert table.sessions().isEmpty()
        deliver_file("c.csv", lines[10:], 3_000)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(table.sessions(), "start_ts", "end_ts", "temp_max") == [
        (timestamp_at(0), timestamp_at(180), 46)
    ]
    assert to_sorted_tuples(quarantine.read(), "line_text", "reason") == [
        ("cut,off", "fields")
    ]
    assert to_sorted_tuples(
        sessions.read_vehicle_states(spark, checkpoint), "late_rows"
    ) == [(1,)]


def test_continuous_ingest_loads_each_file_once(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "checkpoint", "out")]
    for name in ("a.csv", "b.csv", None):
        if name:
            write_lines(
                tmp_path / "in" / name,
                [line_of(Reading(0, "v", timestamp_at(0))), name],
            )
        ingest.start_ingest(
            spark, *paths, trigger_s=TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    landed = read_landed(spark, paths[-1])
    assert (
        to_sorted_tuples(landed.readings, "vehicle_id", "ts")
        == [("v", timestamp_at(0))] * 2
    )
    assert to_sorted_tuples(landed.quarantine, "line_text", "reason") == [
        ("a.csv", "fields"),
        ("b.csv", "fields"),
    ]


def test_replayed_micro_batch_is_not_double_counted(spark, tmp_path, feed_to):
    table = totals.HourlyCompleteness(spark, str(tmp_path / "hours"))
    feed = feed_to(totals.start_hourly_completeness, table)
    feed(Reading(1, "v", timestamp_at(0)), Reading(2, "v", timestamp_at(900 * HOUR_S)))
    crash_after(
        table,
        "write",
        lambda: feed(
            Reading(3, "v", timestamp_at(5)), Reading(4, "v", timestamp_at(6))
        ),
    )
    feed()
    assert to_sorted_tuples(table.read(), "hour_start", "actual") == [
        (timestamp_at(0), 3),
        (timestamp_at(900 * HOUR_S), 1),
    ]


def test_updated_session_moves_to_new_daily_totals_group(spark, tmp_path, feed_to):
    table = totals.DailyTotals(spark, str(tmp_path / "totals"))
    feed = feed_to(totals.start_daily_totals, table, schemas.SESSION_LOG_SCHEMA)
    feed(Write(1))
    assert to_sorted_tuples(table.read()) == [
        (timestamp_at(0).date(), "discharge", 1, 600, 10.0)
    ]
    crash_after(
        table,
        "write",
        lambda: feed(Write(2, session_type="charge", end_ts=timestamp_at(60))),
    )
    feed(Write(3, end_ts=None))
    assert to_sorted_tuples(table.read()) == [
        (timestamp_at(0).date(), "charge", 1, 60, 10.0)
    ]


def test_overheat_alert_is_emitted_immediately_then_updated(spark, tmp_path, feed_to):
    def make_reading(seq: int, temp_max: int | None) -> Reading:
        return Reading(seq, "v", timestamp_at(seq), temp_max=temp_max)

    table = alerts.OverheatAlerts(spark, str(tmp_path / "alerts"))
    feed = feed_to(alerts.start_overheat_alerts, table)
    feed(
        make_reading(1, 44),
        make_reading(2, 45),
        make_reading(3, 41),
        make_reading(4, 215),
    )
    assert to_sorted_tuples(table.read()) == [(2, "v", timestamp_at(2), None, 45)]
    feed(
        make_reading(5, 0)._replace(ts=timestamp_at(0)),
        make_reading(6, 47),
        make_reading(7, None),
        make_reading(8, 40),
    )
    assert to_sorted_tuples(table.read()) == [
        (2, "v", timestamp_at(2), timestamp_at(8), 47)
    ]
    feed(make_reading(9, 46))
    assert to_sorted_tuples(table.read()) == [
        (2, "v", timestamp_at(2), timestamp_at(8), 47),
        (9, "v", timestamp_at(9), None, 46),
    ]


def test_silence_alert_is_raised_during_gap_then_closed_or_retracted(
    spark, tmp_path, feed_to
):
    def make_reading(seq: int, vehicle_id: str, hour: int) -> Reading:
        return Reading(seq, vehicle_id, timestamp_at(hour * HOUR_S), soc=float(seq))

    table = alerts.SilenceAlerts(spark, str(tmp_path / "alerts"))
    feed = feed_to(alerts.start_silence_alerts, table)
    stale_readings = [
        make_reading(1, "back", 0),
        make_reading(2, "delayed", 0),
        make_reading(3, "resent", 0),
    ]
    feed(*stale_readings, make_reading(4, "idle", 1), make_reading(5, "active", 12))
    assert to_sorted_tuples(table.read(), "vehicle_id", "resumed_ts") == [
        (r.vehicle_id, None) for r in stale_readings
    ]
    feed(
        make_reading(6, "back", 13),
        make_reading(7, "delayed", 5),
        make_reading(8, "resent", 0),
    )
    assert to_sorted_tuples(table.read()) == [
        ("back", timestamp_at(0), 1.0, timestamp_at(13 * HOUR_S)),
        ("idle", timestamp_at(HOUR_S), 4.0, None),
        ("resent", timestamp_at(0), 8.0, None),
    ]
