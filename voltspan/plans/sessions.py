"""Queries that sessionize typed readings and compute session metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from voltspan.operators import boundaries, energy, runs, sessions, tuning
from voltspan.operators.readings import build_reading_timeline, within
from voltspan.operators.sessions import (
    BATCH_RULE,
    IS_OPEN,
    STREAM_RULE,
    SessionRule,
    get_all_sessions,
    get_closed_sessions,
    detect_spans,
)
from voltspan.operators.timeline import Timeline
from voltspan.plans import REPORT_DAYS
from voltspan.schemas import SESSION_VALUE_COLUMNS, TEMPERATURE_COLUMNS
from voltspan.sources.archive import load

_TRIP_RULE = replace(STREAM_RULE, temperatures=False)


def _load_reading_timeline(spark: SparkSession, archive: str) -> Timeline:
    return build_reading_timeline(load(spark, archive, "readings"))


def _detect_report_period_sessions(spark: SparkSession, archive: str) -> DataFrame:
    readings_df = within(load(spark, archive, "readings"), REPORT_DAYS)
    return get_all_sessions(
        detect_spans(build_reading_timeline(readings_df), BATCH_RULE)
    )


def sessions_batch(spark: SparkSession, archive: str) -> DataFrame:
    """Detect each battery's alternating charges and discharges in the report period, ignoring braking."""
    sessions_df = _detect_report_period_sessions(spark, archive)
    return sessions_df.select(
        "vehicle_id", "session_no", "row_key", *SESSION_VALUE_COLUMNS
    )


def sessions_gap_split(spark: SparkSession, archive: str) -> DataFrame:
    """Return closed sessions for all dates under the streaming rule, splitting trips at parking gaps."""
    sessions_df = get_closed_sessions(
        detect_spans(_load_reading_timeline(spark, archive), _TRIP_RULE)
    )
    return sessions_df.select(
        "vehicle_id", "session_no", *SESSION_VALUE_COLUMNS, "ended_by"
    )


def union_session_types(spark: SparkSession, archive: str) -> DataFrame:
    """Union the report period's batch-rule charges and gap-split trips, tagged by session type."""
    timeline = build_reading_timeline(
        within(load(spark, archive, "readings"), REPORT_DAYS)
    )

    def detect_intervals(rule: SessionRule, session_type: str) -> DataFrame:
        sessions_df = get_all_sessions(detect_spans(timeline, rule)).where(
            f"session_type = '{session_type}'"
        )
        return sessions_df.select(
            "vehicle_id", "start_ts", "end_ts", "start_soc", "end_soc"
        )

    return boundaries.union_session_types(
        detect_intervals(BATCH_RULE, "charge"),
        detect_intervals(_TRIP_RULE, "discharge"),
    )


def session_temperature_extremes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the maximum and minimum temperature of each closed session under the streaming rule."""
    sessions_df = get_closed_sessions(
        detect_spans(_load_reading_timeline(spark, archive), STREAM_RULE)
    )
    return sessions_df.select(
        "vehicle_id", "session_no", "start_ts", *TEMPERATURE_COLUMNS
    )


def sign_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Return maximal runs of same-sign current; each run's anchor is a candidate session start."""
    return runs.sign_runs(_load_reading_timeline(spark, archive)).rows.select(
        "vehicle_id",
        "run_no",
        "sign",
        "run_length",
        "anchor_seq",
        "anchor_ts",
        "anchor_soc",
        "last_ts",
    )


def charge_state(spark: SparkSession, archive: str) -> DataFrame:
    """Annotate each reading with the batch rule's debounce counter and the last confirmed mode."""
    return runs.charge_state(_load_reading_timeline(spark, archive), BATCH_RULE.bound)


def debounce_counter(spark: SparkSession, archive: str) -> DataFrame:
    """Annotate each reading with the streaming rule's debounce counter, to debug live transitions."""
    return runs.charge_state(
        _load_reading_timeline(spark, archive), STREAM_RULE.bound
    ).drop("mode")


def session_boundaries(spark: SparkSession, archive: str) -> DataFrame:
    """Return the start and end readings of each session in the report period."""
    return boundaries.extract_session_boundaries(
        _detect_report_period_sessions(spark, archive)
    )


def pair_session_bounds(spark: SparkSession, archive: str) -> DataFrame:
    """Rebuild intervals from boundary readings by pairing the n-th start with the n-th end."""
    return boundaries.pair_boundaries(session_boundaries(spark, archive))


def close_trailing_session(spark: SparkSession, archive: str) -> DataFrame:
    """Return sessions still open at the end of the report period, closed at their last reading."""
    open_sessions_df = _detect_report_period_sessions(spark, archive).where(IS_OPEN)
    return open_sessions_df.select("vehicle_id", "session_no", *SESSION_VALUE_COLUMNS)


def parking_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps of 30 minutes or more between a discharging vehicle's non-negative current readings."""
    return sessions.parking_gaps(_load_reading_timeline(spark, archive))


def readings_with_session(spark: SparkSession, archive: str) -> DataFrame:
    """Label each reading with its session, plus elapsed time and SOC change since the session start."""
    readings_df = load(spark, archive, "readings")
    sessions_df = get_all_sessions(
        detect_spans(build_reading_timeline(readings_df), BATCH_RULE)
    )
    return boundaries.label_readings(readings_df, sessions_df)


def session_amp_hours(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the ampere-hours into and out of the battery for each session."""
    return energy.compute_session_flows(_load_reading_timeline(spark, archive)).select(
        "vehicle_id",
        "session_no",
        "session_type",
        "start_ts",
        "covered_s",
        "ah_in",
        "ah_out",
    )


def braking_pulses(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate the regenerative braking pulses in each discharge session."""
    flows_df = energy.compute_session_flows(_load_reading_timeline(spark, archive))
    return flows_df.where("session_type = 'discharge'").select(
        "vehicle_id",
        "session_no",
        "start_ts",
        "reading_count",
        "pulses",
        "pulse_readings",
        "longest_pulse",
        "strongest_a",
    )


def pack_capacity_estimate(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each battery's capacity in ampere-hours from its larger charges."""
    return energy.estimate_pack_capacity(
        energy.compute_session_flows(_load_reading_timeline(spark, archive))
    )


def debounce_sweep(spark: SparkSession, archive: str) -> DataFrame:
    """Compare session counts and durations across debounce bounds from 1 to 8."""
    return tuning.debounce_sweep(_load_reading_timeline(spark, archive))


def parking_threshold_sweep(spark: SparkSession, archive: str) -> DataFrame:
    """Compare trip counts and durations across parking thresholds from 5 to 120 minutes."""
    return tuning.parking_threshold_sweep(_load_reading_timeline(spark, archive))


def batch_stream_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile each batch session against the sessions detected by the streaming rule."""
    timeline = _load_reading_timeline(spark, archive)
    report_timeline = timeline.where(REPORT_DAYS.contains("ts"))
    return tuning.reconcile_sessions(
        get_all_sessions(detect_spans(report_timeline, BATCH_RULE)),
        get_closed_sessions(detect_spans(timeline, _TRIP_RULE)),
    )
