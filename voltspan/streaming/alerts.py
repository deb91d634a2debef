"""Streaming alerts for overheating batteries and vehicles that stop reporting. Late readings are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltspan.functions.battery import PROBE_MAX_TEMP
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import lead_value, last_non_null
from voltspan.functions.times import HOUR_S, epoch_seconds, seconds_between
from voltspan.operators.readings import filter_usable_readings
from voltspan.operators.resume import resume_timeline
from voltspan.operators.thermal import OVERHEAT_CLEAR_THRESHOLD, OVERHEAT_THRESHOLD
from voltspan.sinks.keyed import KeyedTable, BatchContext, VehicleState
from voltspan.streaming.runner import TRIGGER_INTERVAL_S, for_each_batch, state_path
from voltspan.workspace import stage

SILENCE_THRESHOLD_S = 12 * HOUR_S

_ALERT_TYPE = "STRUCT<raised_seq: BIGINT, raised_ts: TIMESTAMP_NTZ>"


class OverheatAlerts(KeyedTable):
    """One row per alert; ``cleared_ts`` is null while it is open."""

    kind = "overheat_alerts"
    schema = """raised_seq BIGINT, vehicle_id STRING, raised_ts TIMESTAMP_NTZ,
        cleared_ts TIMESTAMP_NTZ, peak_temp INT"""
    keys = ("raised_seq",)


class SilenceAlerts(KeyedTable):
    """One row per reporting gap; ``resumed_ts`` is null until the vehicle reports again."""

    kind = "silence_alerts"
    schema = """vehicle_id STRING, silent_since_ts TIMESTAMP_NTZ, last_soc DOUBLE,
        resumed_ts TIMESTAMP_NTZ"""
    keys = ("vehicle_id", "silent_since_ts")


class _OverheatState(VehicleState):
    """Stores an open alert as a reading at its peak temperature, so the next batch raises the same alert again."""

    kind = "heat_state"
    schema = (
        f"vehicle_id STRING, ts TIMESTAMP_NTZ, temp_max INT, saved_alert {_ALERT_TYPE}"
    )


class _LastSeenState(VehicleState):
    kind = "last_heard"
    schema = "vehicle_id STRING, ts TIMESTAMP_NTZ, soc DOUBLE"


def start_overheat_alerts(
    readings: DataFrame,
    checkpoint: str,
    target: OverheatAlerts,
    raise_threshold: int = OVERHEAT_THRESHOLD,
    clear_threshold: int = OVERHEAT_CLEAR_THRESHOLD,
    trigger_s: int | None = TRIGGER_INTERVAL_S,
) -> StreamingQuery:
    """Raise an alert when a battery pack reaches ``raise_threshold``, and clear it at or below ``clear_threshold``.

    The hysteresis prevents alert flapping when the temperature fluctuates around the limit.
    """
    if clear_threshold >= raise_threshold:
        raise ValueError(
            "An alert must clear at a lower temperature than it is raised at"
        )
    state = _OverheatState(readings.sparkSession, state_path(checkpoint))

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        def update_state(previous_state: DataFrame) -> DataFrame:
            alerts = stage(
                _track_overheat_alerts(
                    previous_state, batch_df, raise_threshold, clear_threshold
                ),
                "alerts",
            )
            target.write(
                alerts.where("alert IS NOT NULL AND has_news").select("*", "alert.*"),
                context.write_id,
            )
            open_alert_peak = (
                "IF(alert IS NOT NULL AND cleared_ts IS NULL, peak_temp, NULL)"
            )
            return derive(
                alerts.where("last_ts IS NOT NULL"),
                ts="last_ts",
                temp_max=open_alert_peak,
                saved_alert="alert",
            )

        state.advance(batch_df, context, update_state)

    return for_each_batch(
        filter_usable_readings(readings), process_batch, checkpoint, trigger_s
    )


def _track_overheat_alerts(
    previous_state: DataFrame,
    readings: DataFrame,
    raise_threshold: int,
    clear_threshold: int,
) -> DataFrame:
    """Return one row per alert in this batch. Each vehicle has one row with ``last_ts`` set, even with no alert."""
    is_hot = f"CASE WHEN temperature >= {raise_threshold} THEN true WHEN temperature <= {clear_threshold} THEN false END"
    alert_expr = "coalesce(saved_alert, struct(seq AS raised_seq, ts AS raised_ts))"
    timeline = (
        resume_timeline(
            previous_state,
            derive(readings, saved_alert=f"CAST(NULL AS {_ALERT_TYPE})"),
            ["seq"],
        )
        .derive(temperature=f"IF(temp_max <= {PROBE_MAX_TEMP}, temp_max, NULL)")
        .scan(
            was_hot=last_non_null(is_hot, before=True),
            is_hot=last_non_null(is_hot),
            next_ts=lead_value("ts"),
        )
        .derive(in_alert="is_hot IS TRUE OR was_hot IS TRUE")
        .where("in_alert OR next_ts IS NULL")
        .scan(
            alert=last_non_null(
                f"IF(is_hot AND was_hot IS NOT TRUE, {alert_expr}, NULL)"
            )
        )
    )
    return timeline.rows.groupBy(
        "vehicle_id", *aliased_columns(alert="IF(in_alert, alert, NULL)")
    ).agg(
        *aliased_columns(
            cleared_ts="max(ts) FILTER (WHERE was_hot AND NOT is_hot)",
            peak_temp="max(temperature)",
            last_ts="max(ts) FILTER (WHERE next_ts IS NULL)",
            has_news="bool_or(is_new)",
        )
    )


def start_silence_alerts(
    readings: DataFrame,
    checkpoint: str,
    target: SilenceAlerts,
    timeout_s: int = SILENCE_THRESHOLD_S,
    trigger_s: int | None = TRIGGER_INTERVAL_S,
) -> StreamingQuery:
    """Alert on vehicles with no readings for ``timeout_s`` seconds, relative to the fleet's latest event time.

    An alert is closed when the vehicle reports again, and retracted if delayed readings invalidate it.
    """
    state = _LastSeenState(readings.sparkSession, state_path(checkpoint))

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        def update_state(previous_state: DataFrame) -> DataFrame:
            gaps = stage(
                _track_reading_gaps(previous_state, batch_df, timeout_s), "pauses"
            )
            changes = _compute_silence_alert_changes(gaps, state.read(), timeout_s)
            target.write(
                changes, context.write_id, order="INT(is_new)", delete="NOT is_silence"
            )
            return gaps.where("is_new AND next_ts IS NULL")

        state.advance(batch_df, context, update_state)

    return for_each_batch(
        filter_usable_readings(readings), process_batch, checkpoint, trigger_s
    )


def _track_reading_gaps(
    previous_state: DataFrame, readings: DataFrame, timeout_s: int
) -> DataFrame:
    """Return readings followed by a gap of at least ``timeout_s`` seconds.

    Also includes each active vehicle's latest reading as of the start and the end of this batch.
    """
    return (
        resume_timeline(previous_state, readings, ["seq"])
        .scan(next_ts=lead_value("ts"))
        .rows.where(
            f"NOT is_new OR next_ts IS NULL OR {seconds_between('ts', 'next_ts')} >= {timeout_s}"
        )
        .select("vehicle_id", "ts", "soc", "next_ts", "is_new")
    )


def _compute_silence_alert_changes(
    gaps: DataFrame, last_seen_state: DataFrame, timeout_s: int
) -> DataFrame:
    """Return the alerts to raise, close or retract as of the fleet's latest event time.

    Idle vehicles are evaluated only if their timeout expired during this batch.
    """
    event_time_s = epoch_seconds("ts")
    last_readings = derive(
        last_seen_state, next_ts="CAST(NULL AS TIMESTAMP_NTZ)", is_new="false"
    )
    max_times = gaps.unionByName(last_readings).selectExpr(
        f"max({event_time_s}) FILTER (WHERE NOT is_new)", f"max({event_time_s})"
    )
    previous_max_time_s, max_time_s = (
        "NULL" if value is None else value for value in max_times.first()
    )
    timed_out = last_readings.where(
        f"{event_time_s} + {timeout_s} BETWEEN {previous_max_time_s} + 1L AND {max_time_s}"
    )
    candidates = derive(
        gaps.unionByName(timed_out.join(gaps, "vehicle_id", "left_anti")),
        silent_since_ts="ts",
        last_soc="soc",
        resumed_ts="next_ts",
        was_raised=f"NOT is_new AND {previous_max_time_s} - {event_time_s} >= {timeout_s}",
        is_silence=f"coalesce({epoch_seconds('next_ts')}, {max_time_s}) - {event_time_s} >= {timeout_s}",
    )
    return candidates.where("IF(was_raised, resumed_ts IS NOT NULL, is_silence)")
