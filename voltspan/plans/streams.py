"""Queries that replay the archive through a streaming job and return the job's stored output.

The archive is replayed in batches. For each batch, the job restarts from its checkpoint
and stops once it has processed all available data.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.times import EPOCH, add_seconds, time_literal
from voltspan.jobs.telemetry import run_batch_job
from voltspan.operators.telemetry import TYPED_COLUMNS
from voltspan.plans import REPORT_DAYS
from voltspan.sinks.keyed import KeyedTable
from voltspan.sinks.readings import Quarantine, read_landed
from voltspan.sinks.sessions import SessionFeed, SessionSink, SessionTable
from voltspan.sources.archive import TABLE_SCHEMAS, load
from voltspan.sources.files import stream_table
from voltspan.sources.replay import (
    FILE_ID,
    replay_rows,
    replay_text_files,
    write_text_files,
)
from voltspan.streaming import alerts, ingest, sessions, totals
from voltspan.streaming.reports import DeliveryReport, LateReadings, StreamReport
from voltspan.streaming.runner import TRIGGER_AVAILABLE_NOW
from voltspan.workspace import scratch_path, scratch_scope

# The checkpoint recovery query stops the job before the first file that arrives at or after this time.
RESTART_AT = datetime(2015, 5, 6, 12)

# A delivery's arrival time as recorded in the archive, without a time zone.
_ARCHIVED_ARRIVAL = add_seconds(EPOCH, "unix_seconds(arrived_at)")

_ARRIVAL_COLUMNS = {"readings": "seq", "session_log": "put_id"}


@dataclass(frozen=True)
class _ReplayDirs:
    """Input, checkpoint and report directories for a single replay."""

    spark: SparkSession
    inbox: str
    checkpoint: str
    reports: str

    def catch_up_stream_job(self, target: SessionSink, *reports: StreamReport) -> None:
        quarantine = Quarantine(self.spark, f"{self.reports}/quarantine")
        sessions.start_stream_job(
            self.spark,
            self.inbox,
            self.checkpoint,
            target,
            quarantine,
            trigger_s=TRIGGER_AVAILABLE_NOW,
            reports=reports,
        ).awaitTermination()


@contextmanager
def _temp_replay_dirs(spark: SparkSession) -> Iterator[_ReplayDirs]:
    """Yield temporary replay directories.

    Scratch paths allocated inside the context are deleted on exit, so allocate target paths before entering.
    """
    with scratch_scope(spark):
        yield _ReplayDirs(
            spark,
            *(scratch_path(spark, name) for name in ("inbox", "checkpoint", "reports")),
        )


def _replay_table(
    spark: SparkSession,
    archive: str,
    table_name: str,
    start: Callable[..., StreamingQuery],
    target: KeyedTable | SessionFeed,
) -> None:
    with _temp_replay_dirs(spark) as replay:
        for _ in replay_rows(
            load(spark, archive, table_name), _ARRIVAL_COLUMNS[table_name], replay.inbox
        ):
            stream_df = stream_table(spark, replay.inbox, TABLE_SCHEMAS[table_name])
            start(
                stream_df, replay.checkpoint, target, trigger_s=TRIGGER_AVAILABLE_NOW
            ).awaitTermination()


def battery_stream_job(spark: SparkSession, archive: str) -> DataFrame:
    """Run the streaming job on the files and return closed sessions, split at parking gaps, with temperatures."""
    table = SessionTable(spark, scratch_path(spark, "sessions"))
    with _temp_replay_dirs(spark) as replay:
        for _ in replay_text_files(
            load(spark, archive, "telemetry_lines"), replay.inbox
        ):
            replay.catch_up_stream_job(table)
    return table.sessions()


def both_jobs_one_table(spark: SparkSession, archive: str) -> DataFrame:
    """Run the streaming job and then the batch job against the same table.

    Batch values overwrite streaming values, but the stored temperatures are preserved.
    """
    table = SessionTable(spark, scratch_path(spark, "sessions"))
    with _temp_replay_dirs(spark) as replay:
        for _ in replay_text_files(
            load(spark, archive, "telemetry_lines"), replay.inbox
        ):
            replay.catch_up_stream_job(table)
        run_batch_job(spark, replay.inbox, REPORT_DAYS, table, replay.reports)
    return table.read().drop("last_put_id")


def stream_checkpoint_resume(spark: SparkSession, archive: str) -> DataFrame:
    """Restart the streaming job from its checkpoint and return each session with the run that closed it."""
    lines_df = load(spark, archive, "telemetry_lines")
    feed_path = scratch_path(spark, "feed")
    before_restart = f"arrived_at < {time_literal(RESTART_AT)}"
    with _temp_replay_dirs(spark) as replay:
        for run_no, arrival_filter in enumerate(
            (before_restart, f"NOT {before_restart}"), start=1
        ):
            write_text_files(lines_df.where(arrival_filter), replay.inbox)
            replay.catch_up_stream_job(SessionFeed(spark, feed_path, run_no))
    return SessionFeed(spark, feed_path).read().drop("ended_by", "closed_seq")


def _run_stream_job_with_report(
    spark: SparkSession, archive: str, report: StreamReport
) -> None:
    with _temp_replay_dirs(spark) as replay:
        table = SessionTable(spark, scratch_path(spark, "sessions"))
        for _ in replay_text_files(
            load(spark, archive, "telemetry_lines"), replay.inbox
        ):
            replay.catch_up_stream_job(table, report)


def stream_delivery_report(spark: SparkSession, archive: str) -> DataFrame:
    """Count the streaming job's readings, late readings and closed sessions per vehicle and delivery."""
    report = DeliveryReport(spark, scratch_path(spark, "deliveries"))
    _run_stream_job_with_report(spark, archive, report)
    return derive(report.totals(), arrived_at=_ARCHIVED_ARRIVAL)


def stream_job_late_report(spark: SparkSession, archive: str) -> DataFrame:
    """Return the late readings dropped by the streaming job, with their event-time lag."""
    report = LateReadings(spark, scratch_path(spark, "late-readings"))
    _run_stream_job_with_report(spark, archive, report)
    late_df = derive(
        report.with_totals(), source_file=FILE_ID, arrived_at=_ARCHIVED_ARRIVAL
    )
    return late_df.withColumnRenamed("source_file", "file_id")


def stream_telemetry_files(spark: SparkSession, archive: str) -> DataFrame:
    """Load each file exactly once through streaming ingestion and return the typed readings."""
    target_path = scratch_path(spark, "ingested")
    with _temp_replay_dirs(spark) as replay:
        for _ in replay_text_files(
            load(spark, archive, "telemetry_lines"), replay.inbox
        ):
            query = ingest.start_ingest(
                spark,
                replay.inbox,
                replay.checkpoint,
                target_path,
                TRIGGER_AVAILABLE_NOW,
            )
            query.awaitTermination()
    readings_df = read_landed(spark, target_path).readings
    return readings_df.select(
        *aliased_columns(file_id=FILE_ID), "reading_date", *TYPED_COLUMNS
    )


def stream_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize the stream of typed readings, emitting each closed session exactly once."""
    feed = SessionFeed(spark, scratch_path(spark, "feed"))
    _replay_table(spark, archive, "readings", sessions.start_session_stream, feed)
    return feed.read().drop("run_no")


def stream_emit_closed(spark: SparkSession, archive: str) -> DataFrame:
    """Audit the session feed: each vehicle's row count should equal its highest session number."""
    audit_aggs = aliased_columns(
        emitted="count(*)",
        last_session_no="max(session_no)",
        closed_until="max(end_ts)",
    )
    return stream_sessions(spark, archive).groupBy("vehicle_id").agg(*audit_aggs)


def stream_vehicle_state(spark: SparkSession, archive: str) -> DataFrame:
    """Return each vehicle's current state: mode, debounce counter, open session and latest reading."""
    table = sessions.VehicleStateTable(spark, scratch_path(spark, "vehicle-states"))
    _replay_table(
        spark, archive, "readings", sessions.start_vehicle_state_stream, table
    )
    return table.read()


def stream_sink_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the session log stream into a keyed table and return the stored rows."""
    table = SessionTable(spark, scratch_path(spark, "sessions"))
    _replay_table(spark, archive, "session_log", sessions.start_session_sink, table)
    return table.read().drop("written_by")


def stream_hourly_completeness(spark: SparkSession, archive: str) -> DataFrame:
    """Return hourly completeness per vehicle, updated as late readings arrive."""
    table = totals.HourlyCompleteness(spark, scratch_path(spark, "hourly-completeness"))
    _replay_table(spark, archive, "readings", totals.start_hourly_completeness, table)
    return table.read()


def stream_daily_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return the fleet's daily session totals, accounting for replayed writes and updated sessions."""
    table = totals.DailyTotals(spark, scratch_path(spark, "daily-totals"))
    _replay_table(spark, archive, "session_log", totals.start_daily_totals, table)
    return table.read()


def stream_overheat_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return overheat alerts, which are raised at 45 degrees and cleared at 40."""
    table = alerts.OverheatAlerts(spark, scratch_path(spark, "overheat-alerts"))
    _replay_table(spark, archive, "readings", alerts.start_overheat_alerts, table)
    return table.read()


def stream_silence_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return alerts for vehicles that sent no readings for twelve hours, with the time reporting resumed."""
    table = alerts.SilenceAlerts(spark, scratch_path(spark, "silence-alerts"))
    _replay_table(spark, archive, "readings", alerts.start_silence_alerts, table)
    return table.read()
