"""Queries over telemetry files. Archived lines are restored to text files for file-based jobs."""

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.battery import direction
from voltspan.functions.columns import aliased_columns
from voltspan.jobs.clocks import repair_clocks
from voltspan.jobs.corrections import CorrectableTelemetry
from voltspan.jobs.telemetry import (
    ingest_files,
    preview_feed,
    report_completeness,
    run_batch_job,
)
from voltspan.operators import telemetry
from voltspan.operators.telemetry import FIELD_POSITIONS, TYPED_COLUMNS
from voltspan.plans import REPORT_DAYS
from voltspan.sinks.readings import LandedTelemetry
from voltspan.sinks.sessions import BoundaryLines, CellTable, SessionTable
from voltspan.sources.archive import load
from voltspan.sources.files import extract_partition_number, read_lines
from voltspan.sources.replay import FILE_ID, restore_files
from voltspan.workspace import scratch_path, scratch_scope


def _restore_telemetry_files(spark: SparkSession, archive: str) -> str:
    return restore_files(load(spark, archive, "telemetry_lines"))


def _ingest_archive(spark: SparkSession, archive: str) -> LandedTelemetry:
    target_path = scratch_path(spark, "ingested")
    with scratch_scope(spark):
        return ingest_files(
            spark, _restore_telemetry_files(spark, archive), target_path
        )


def battery_batch_job(spark: SparkSession, archive: str) -> DataFrame:
    """Run the batch job against a copy of the existing cell table and return the sessions it wrote."""
    table = CellTable(spark, scratch_path(spark, "session-cells"))
    table.import_cells(load(spark, archive, "session_store"))
    reports_dir = scratch_path(spark, "reports")
    with scratch_scope(spark):
        result = run_batch_job(
            spark,
            _restore_telemetry_files(spark, archive),
            REPORT_DAYS,
            table,
            reports_dir,
        )
    return table.sessions(REPORT_DAYS, only=result.sessions.select("row_key"))


def batch_job_boundary_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Run the batch job and return the raw lines at the start and end of each session."""
    boundary_sink = BoundaryLines(spark, scratch_path(spark, "boundary-lines"))
    with scratch_scope(spark):
        table = SessionTable(spark, scratch_path(spark, "sessions"))
        reports_dir = scratch_path(spark, "reports")
        run_batch_job(
            spark,
            _restore_telemetry_files(spark, archive),
            REPORT_DAYS,
            table,
            reports_dir,
            evidence=boundary_sink,
        )
    return boundary_sink.read().drop("first_day", "last_day")


def data_completeness(spark: SparkSession, archive: str) -> DataFrame:
    """Return the percentage of expected readings received per vehicle for the report period."""
    return report_completeness(
        spark, _restore_telemetry_files(spark, archive), REPORT_DAYS
    )


def ingest_telemetry(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the files and return the typed readings with the sign of the current."""
    return _ingest_archive(spark, archive).readings.select(
        *TYPED_COLUMNS, *aliased_columns(sign=direction())
    )


def filter_malformed_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the files and return the quarantined lines with their rejection reason."""
    quarantine_df = _ingest_archive(spark, archive).quarantine
    return quarantine_df.select(
        *aliased_columns(file_id=FILE_ID), "line_text", "reason"
    )


def scan_text_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Read every raw line of the files with the text reader."""
    return read_lines(spark, _restore_telemetry_files(spark, archive)).select(
        *aliased_columns(file_id=FILE_ID), "line_text"
    )


def scan_telemetry_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the nine known fields from every line as unvalidated strings."""
    fields_df = telemetry.split_fields(scan_text_lines(spark, archive))
    return fields_df.select("file_id", *FIELD_POSITIONS)


def event_time(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the event time of each archived line, returning null if it is missing or invalid."""
    return telemetry.parse_lines(load(spark, archive, "telemetry_lines")).select(
        "file_id", "line_no", "ts"
    )


def project_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Return the typed reading of each valid archived line, with its source file and line number."""
    parsed_df = telemetry.parse_lines(load(spark, archive, "telemetry_lines"))
    return telemetry.get_accepted_readings(parsed_df).select(
        "file_id", "line_no", *TYPED_COLUMNS
    )


def preview_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first ten lines and their keys, unfiltered, to sanity-check a new feed."""
    return telemetry.preview(load(spark, archive, "telemetry_lines"))


def preview_raw_files(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first ten lines of each delivered text file, with their key and any rejection reason."""
    parts_df = preview_feed(
        spark, restore_files(load(spark, archive, "telemetry_lines"), number_parts=True)
    )
    position_cols = aliased_columns(
        file_id=FILE_ID,
        part=extract_partition_number("source_file", "part"),
        place="pos",
    )
    return telemetry.preview_files(
        parts_df.select(*position_cols, "line_text"), ["part", "place"], file="file_id"
    )


def repair_clock_faults(spark: SparkSession, archive: str) -> DataFrame:
    """Store the readings with repaired timestamps and return those affected by a reset or stuck clock."""
    output_dir = scratch_path(spark, "clock-repair")
    return repair_clocks(
        load(spark, archive, "telemetry_lines"),
        f"{output_dir}/readings",
        f"{output_dir}/quarantine",
    ).faults


def replay_quarantined_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Load the lines, apply the senders' corrections, and return the changed sessions."""
    telemetry_store = CorrectableTelemetry(spark, scratch_path(spark, "correctable"))
    telemetry_store.load(load(spark, archive, "telemetry_lines"))
    return telemetry_store.replay(
        load(spark, archive, "line_corrections"), "corrections"
    )


def file_quality_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report accepted, rejected and duplicate line counts and the maximum arrival delay per file."""
    return telemetry.audit_file_quality(load(spark, archive, "telemetry_lines"))
