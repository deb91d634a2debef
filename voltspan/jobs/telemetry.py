"""Batch jobs that process directories of telemetry files."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.battery import SAMPLES_PER_DAY
from voltspan.functions.columns import derive
from voltspan.functions.times import DateRange
from voltspan.operators.boundaries import boundary_lines
from voltspan.operators.completeness import completeness
from voltspan.operators.sessions import (
    BATCH_RULE,
    SessionRule,
    get_all_sessions,
    detect_spans,
)
from voltspan.operators.telemetry import (
    LINE_ORDER,
    get_accepted_readings,
    parse_lines,
    preview_files,
)
from voltspan.operators.timeline import Timeline
from voltspan.schemas import STORED_SESSION_COLUMNS, TEMPERATURE_COLUMNS
from voltspan.sinks.readings import (
    LANDING_PARTITION_COLUMNS,
    LandedTelemetry,
    prepare_for_landing,
    read_landed,
)
from voltspan.sinks.sessions import BoundaryLines, SessionSink
from voltspan.sources.files import FILE_ORDER_COLUMNS, read_lines, read_ordered_lines
from voltspan.workspace import save


def _write_parsed_lines(
    parsed_df: DataFrame, target_path: str, keep_text: bool = False
) -> LandedTelemetry:
    prepare_for_landing(parsed_df, keep_text).write.partitionBy(
        *LANDING_PARTITION_COLUMNS
    ).parquet(target_path)
    return read_landed(parsed_df.sparkSession, target_path)


def preview_feed(
    spark: SparkSession, input_path: str, num_lines: int = 10
) -> DataFrame:
    """Return the first lines of a raw file, or of each file in a directory, with any rejection reasons."""
    return preview_files(
        read_ordered_lines(spark, input_path), FILE_ORDER_COLUMNS, num_lines
    )


def ingest_files(
    spark: SparkSession, input_path: str, target_path: str
) -> LandedTelemetry:
    """Write valid readings to a typed table and quarantine rejected lines.

    Both are written under ``target_path``, which must not already exist.
    """
    return _write_parsed_lines(parse_lines(read_lines(spark, input_path)), target_path)


def report_completeness(
    spark: SparkSession,
    input_path: str,
    date_range: DateRange,
    samples_per_day: int = SAMPLES_PER_DAY,
) -> DataFrame:
    """Compute the percentage of expected readings received per vehicle, directly from the raw files."""
    return completeness(
        get_accepted_readings(parse_lines(read_lines(spark, input_path))),
        date_range,
        samples_per_day,
    )


@dataclass(frozen=True)
class BatchRun:
    """The outputs of one batch job run, stored under ``folder``."""

    folder: str
    quarantine: DataFrame
    completeness: DataFrame
    sessions: DataFrame


def run_batch_job(
    spark: SparkSession,
    input_path: str,
    date_range: DateRange,
    sink: SessionSink,
    reports_path: str,
    rule: SessionRule = BATCH_RULE,
    samples_per_day: int = SAMPLES_PER_DAY,
    evidence: BoundaryLines | None = None,
) -> BatchRun:
    """Report completeness for a date range and upsert its sessions into ``sink``.

    Sessions are clipped to the range: detection starts with no prior state on the first day, and each
    vehicle's last session ends at its last reading. Each run writes to a new directory under ``reports_path``.
    If ``evidence`` is given, the raw lines at which sessions start and end are written to it.
    The upsert runs last and is atomic, so an interrupted run is safe to retry.
    """
    run_id = f"batch-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    run_path = f"{reports_path}/{run_id}"
    parsed_df = parse_lines(read_lines(spark, input_path))
    in_range_df = parsed_df.where(f"reason IS NOT NULL OR {date_range.contains('ts')}")
    telemetry = _write_parsed_lines(
        in_range_df, f"{run_path}/lines", keep_text=evidence is not None
    )
    completeness_df = save(
        completeness(telemetry.readings, date_range, samples_per_day),
        f"{run_path}/completeness",
    )

    order_by = (*LINE_ORDER, *(TEMPERATURE_COLUMNS if rule.temperatures else ()))
    detected_df = get_all_sessions(
        detect_spans(
            Timeline.of(telemetry.readings.select("vehicle_id", *order_by), order_by),
            rule,
        )
    )
    boundary_columns = ("opening", "closing", "ended_by")
    sessions_df = save(
        detected_df.select("session_no", *STORED_SESSION_COLUMNS, *boundary_columns),
        f"{run_path}/sessions",
    )
    if evidence is not None:
        date_range_exprs = {
            "first_day": f"DATE '{date_range.first}'",
            "last_day": f"DATE '{date_range.last}'",
        }
        evidence.write(
            derive(boundary_lines(sessions_df, telemetry.readings), **date_range_exprs),
            run_id,
        )
    sink.upsert(sessions_df, run_id, order="session_no", writer="batch")
    return BatchRun(run_path, telemetry.quarantine, completeness_df, sessions_df)
