"""Validate and deduplicate the session write log to get the latest version of each session."""

from pyspark.sql import DataFrame

from voltspan.functions.battery import is_finite
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import lead_value
from voltspan.functions.times import seconds_between
from voltspan.operators.timeline import Timeline

# Conditions a write must meet to be stored. Order matters: the first failure is the rejection reason.
_VALIDATION_RULES = {
    "start_ts": "(start_ts IS NOT NULL)",
    "end_ts": "(end_ts IS NOT NULL)",
    "start_soc": is_finite("start_soc"),
    "end_soc": is_finite("end_soc"),
}

_LENGTH_S = seconds_between("start_ts", "end_ts")


def filter_valid_writes(writes: DataFrame) -> DataFrame:
    """Keep writes with both timestamps and finite SOC values. Implausible values are not rejected."""
    return writes.where(" AND ".join(_VALIDATION_RULES.values()))


def get_rejected_writes(log_df: DataFrame) -> DataFrame:
    """Return each invalid write with the first column that failed validation and its occurrence count."""
    when_clauses = " ".join(
        f"WHEN {condition} IS NOT TRUE THEN '{name}'"
        for name, condition in _VALIDATION_RULES.items()
    )
    return (
        derive(log_df, reason=f"CASE {when_clauses} END")
        .where("reason IS NOT NULL")
        .groupBy("put_id", "vehicle_id", "session_type", "start_ts", "end_ts", "reason")
        .agg(*aliased_columns(copies="count(*)"))
    )


def get_latest_sessions(log_df: DataFrame) -> DataFrame:
    """Return the latest valid write per vehicle and start time, with its duration in ``length_s``.

    Null temperatures do not overwrite earlier values.
    """
    latest_aggs = aliased_columns(
        write="max_by(struct(session_type, end_ts, start_soc, end_soc), put_id)",
        temp_max="max_by(temp_max, put_id) FILTER (WHERE temp_max IS NOT NULL)",
        temp_min="max_by(temp_min, put_id) FILTER (WHERE temp_min IS NOT NULL)",
    )
    sessions = (
        filter_valid_writes(log_df).groupBy("vehicle_id", "start_ts").agg(*latest_aggs)
    )
    flattened_df = sessions.select(
        "vehicle_id", "start_ts", "write.*", "temp_max", "temp_min"
    )
    return derive(flattened_df, length_s=_LENGTH_S)


def build_session_timeline(log_df: DataFrame) -> Timeline:
    """Return the latest version of each session, without temperatures, ordered by start time per vehicle.

    Ordering and deduplication use the same sort, so they need only one shuffle.
    """
    writes = Timeline.of(
        filter_valid_writes(log_df).drop("temp_max", "temp_min"), ("start_ts", "put_id")
    )
    return (
        writes.scan(next_write_start=lead_value("start_ts"))
        .where("NOT start_ts <=> next_write_start")
        .derive(length_s=_LENGTH_S)
    )
