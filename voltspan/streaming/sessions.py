"""Streaming session detection over telemetry files or typed readings, and its outputs.

Results do not depend on micro-batch boundaries. A reading older than its vehicle's latest is dropped
and counted as late. An idle vehicle's session stays open, since a trip's end SOC is only known after
the trip.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltspan.functions.columns import derive
from voltspan.operators.readings import filter_usable_readings
from voltspan.operators.resume import (
    arrivals,
    resume_span_detection,
    extract_detector_states,
    vehicle_states,
)
from voltspan.operators.sessions import STREAM_RULE, SessionRule, get_closed_sessions
from voltspan.operators.telemetry import get_accepted_readings, parse_lines, rejected
from voltspan.schemas import SENSOR_COLUMNS
from voltspan.sinks.keyed import KeyedTable, BatchContext
from voltspan.sinks.readings import Quarantine, drop_accepted_line_text
from voltspan.sinks.sessions import LOG_ORDER_COLUMN, DetectorState, SessionSink
from voltspan.sources.files import stream_lines
from voltspan.streaming.reports import ARRIVAL_SEQ, StreamReport
from voltspan.streaming.runner import TRIGGER_INTERVAL_S, for_each_batch, state_path
from voltspan.workspace import stage

# Lines have no sequence number, so sensor values break ties within the same delivery and second.
_DELIVERY_ORDER_COLUMNS = ("arrived_at", "ts", *SENSOR_COLUMNS)


class VehicleStateTable(KeyedTable):
    """Each vehicle's mode, debounce counter, open session, last reading and late reading count."""

    kind = "vehicle_states"
    schema = """vehicle_id STRING, mode STRING, counter INT, open_start_ts TIMESTAMP_NTZ,
        open_start_soc DOUBLE, last_ts TIMESTAMP_NTZ, last_soc DOUBLE, late_rows BIGINT"""
    keys = ("vehicle_id",)


def start_stream_job(
    spark: SparkSession,
    input_path: str,
    checkpoint: str,
    target: SessionSink,
    quarantine: Quarantine,
    rule: SessionRule = STREAM_RULE,
    trigger_s: int | None = TRIGGER_INTERVAL_S,
    reports: Sequence[StreamReport] = (),
) -> StreamingQuery:
    """Stream telemetry files from ``input_path`` and upsert each session into ``target`` as it closes.

    All ``reports`` are updated in the same micro-batch. Use :func:`read_vehicle_states` to get each
    vehicle's open session and late reading count.
    """
    state = DetectorState(spark, state_path(checkpoint))
    rule = replace(rule, closed_seq=bool(reports))

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        parsed_lines = stage(drop_accepted_line_text(batch_df), "lines")
        quarantine.append(rejected(parsed_lines), context.write_id)
        readings = derive(get_accepted_readings(parsed_lines), seq=ARRIVAL_SEQ)

        def update_state(previous_state: DataFrame) -> DataFrame:
            spans = stage(
                resume_span_detection(
                    previous_state,
                    readings.drop("source_file"),
                    _DELIVERY_ORDER_COLUMNS,
                    rule,
                ),
                "spans",
            )
            closed_sessions = get_closed_sessions(spans)
            target.upsert(
                closed_sessions, context.write_id, order="session_no", writer="stream"
            )
            if reports:
                new_readings = stage(
                    arrivals(
                        previous_state, readings, _DELIVERY_ORDER_COLUMNS
                    ).rows.where("is_new"),
                    "arrivals",
                )
                for report in reports:
                    report.record(new_readings, closed_sessions, context)
            return extract_detector_states(spans)

        state.advance(readings, context, update_state)

    return for_each_batch(
        parse_lines(stream_lines(spark, input_path)),
        process_batch,
        checkpoint,
        trigger_s,
    )


def _start_session_detection(
    readings: DataFrame,
    checkpoint: str,
    write_output: Callable[[DataFrame, str], None],
    rule: SessionRule,
    trigger_s: int | None,
) -> StreamingQuery:
    state = DetectorState(readings.sparkSession, state_path(checkpoint))

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        def update_state(previous_state: DataFrame) -> DataFrame:
            spans = stage(
                resume_span_detection(previous_state, batch_df, ["seq"], rule), "spans"
            )
            write_output(spans, context.write_id)
            return extract_detector_states(spans)

        state.advance(batch_df, context, update_state)

    return for_each_batch(
        filter_usable_readings(readings), process_batch, checkpoint, trigger_s
    )


def start_session_stream(
    readings: DataFrame,
    checkpoint: str,
    target: SessionSink,
    rule: SessionRule = STREAM_RULE,
    trigger_s: int | None = TRIGGER_INTERVAL_S,
) -> StreamingQuery:
    """Detect sessions in a stream of typed readings, and upsert each in the micro-batch that closes it."""

    def write_sessions(spans: DataFrame, write_id: str) -> None:
        target.upsert(
            get_closed_sessions(spans), write_id, order="session_no", writer="stream"
        )

    return _start_session_detection(
        readings, checkpoint, write_sessions, replace(rule, closed_seq=True), trigger_s
    )


def start_vehicle_state_stream(
    readings: DataFrame,
    checkpoint: str,
    target: VehicleStateTable,
    rule: SessionRule = STREAM_RULE,
    trigger_s: int | None = TRIGGER_INTERVAL_S,
) -> StreamingQuery:
    """Upsert a vehicle's state into ``target`` in every micro-batch that has readings for it."""

    def write_vehicle_states(spans: DataFrame, write_id: str) -> None:
        target.write(vehicle_states(extract_detector_states(spans)), write_id)

    return _start_session_detection(
        readings,
        checkpoint,
        write_vehicle_states,
        replace(rule, temperatures=False),
        trigger_s,
    )


def start_session_sink(
    session_writes: DataFrame,
    checkpoint: str,
    target: SessionSink,
    trigger_s: int | None = TRIGGER_INTERVAL_S,
) -> StreamingQuery:
    """Upsert a stream of session writes in ``put_id`` order, skipping the invalid ones."""

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        target.upsert(
            batch_df, context.write_id, order=LOG_ORDER_COLUMN, writer="stream"
        )

    return for_each_batch(session_writes, process_batch, checkpoint, trigger_s)


def read_vehicle_states(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read every vehicle's state as of a session stream's latest micro-batch."""
    return vehicle_states(DetectorState(spark, state_path(checkpoint)).read())


def migrate_state(spark: SparkSession, checkpoint: str, new_checkpoint: str) -> None:
    """Copy a stopped session stream's state to a new checkpoint. The log of processed files is not copied."""
    states = DetectorState(spark, state_path(checkpoint)).read()
    DetectorState(spark, state_path(new_checkpoint)).write(
        states, "carried-over", version="-1"
    )
