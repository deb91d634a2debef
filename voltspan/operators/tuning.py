"""Session rule tuning: parameter sweeps and reconciliation of the output of two rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import last_non_null
from voltspan.functions.times import seconds_between
from voltspan.operators.runs import assign_sessions, sign_runs
from voltspan.operators.sessions import (
    STREAM_RULE,
    SessionRule,
    get_closed_sessions,
    follows_parking_gap,
    mark_session_splits,
    assemble_spans,
)
from voltspan.operators.timeline import Timeline
from voltspan.workspace import stage

SHORT_SESSION_S = 300


def debounce_sweep(
    readings: Timeline, bounds: Sequence[int] = range(1, 9)
) -> DataFrame:
    """Compute session totals per debounce bound ``k``. The readings are sorted once for all bounds."""
    sessions = (
        assign_sessions(sign_runs(readings).fan_out("k", bounds), bound="k")
        .groupBy("vehicle_id", "k", "session_no", "session_type")
        .agg(
            *aliased_columns(
                length_s=seconds_between("min(anchor_ts)", "max(until_ts)")
            )
        )
    )
    return sessions.groupBy("k", "session_type").agg(
        *aliased_columns(
            sessions="count(*)",
            vehicles="count(DISTINCT vehicle_id)",
            total_min="sum(length_s DIV 60)",
            short_sessions=f"count_if(length_s < {SHORT_SESSION_S})",
        )
    )


def parking_threshold_sweep(
    readings: Timeline,
    gap_minutes: Sequence[int] = (5, 15, 30, 60, 120),
    bound: int = STREAM_RULE.bound,
) -> DataFrame:
    """Compute trip totals per parking threshold.

    Session splits are computed once for the shortest threshold; longer thresholds use a subset of its stops.
    """
    session_splits = (
        mark_session_splits(readings, SessionRule(bound, min(gap_minutes) * 60))
        .where("turns OR parks")
        .fan_out("gap_minutes", gap_minutes)
        .derive(parks=f"parks AND {follows_parking_gap('gap_minutes * 60')}")
    )
    trips = (
        get_closed_sessions(assemble_spans(session_splits, temperatures=False))
        .where("session_type = 'discharge'")
        .select("gap_minutes", "ended_by", "start_ts", "end_ts", "duration_min")
    )
    thresholds = trips.sparkSession.sql(
        "SELECT explode(?) AS gap_minutes", [list(gap_minutes)]
    )
    return (
        trips.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("gap_minutes")
        .agg(
            *aliased_columns(
                trips="count(start_ts)",
                parking_ends="count_if(ended_by = 'parking')",
                empty_trips="count_if(end_ts = start_ts)",
                total_min="coalesce(sum(duration_min), 0)",
            )
        )
    )


def reconcile_sessions(sessions: DataFrame, other_sessions: DataFrame) -> DataFrame:
    """Compute each session's overlap with ``other_sessions``, split by whether the types match.

    A vehicle's sessions must not overlap within either input. A single sweep-line pass can then find
    every overlap at the later of its two start times by comparing the latest session from each input.
    """

    def tag_source(df: DataFrame, is_own: bool) -> DataFrame:
        return df.selectExpr(
            "vehicle_id",
            "session_no",
            "session_type",
            "start_ts",
            "end_ts",
            f"{is_own} AS is_own",
        )

    combined = stage(
        tag_source(sessions, True).union(tag_source(other_sessions, False)),
        "compared-sessions",
    )
    struct_expr = "struct(session_no, session_type, start_ts, end_ts)"
    with_latest_sessions = Timeline.of(
        combined, ("start_ts", "end_ts", "session_type", "is_own")
    ).scan(
        own=last_non_null(f"IF(is_own, {struct_expr}, NULL)"),
        other=last_non_null(f"IF(is_own, NULL, {struct_expr})"),
    )
    overlap_expr = seconds_between("start_ts", "least(own.end_ts, other.end_ts)")
    pairs = derive(
        with_latest_sessions.rows.where("own IS NOT NULL"),
        overlap_s=f"IF(other IS NULL, 0, greatest({overlap_expr}, 0))",
        same_type="own.session_type <=> other.session_type",
        same_times="own.start_ts <=> other.start_ts AND own.end_ts <=> other.end_ts",
    )
    return (
        pairs.select("vehicle_id", "own.*", "overlap_s", "same_type", "same_times")
        .groupBy("vehicle_id", "session_no", "session_type", "start_ts", "end_ts")
        .agg(
            *aliased_columns(
                overlap_count="count_if(overlap_s > 0)",
                same_type_s="sum(IF(same_type, overlap_s, 0))",
                other_type_s="sum(IF(same_type, 0, overlap_s))",
                uncovered_s=f"{seconds_between('start_ts', 'end_ts')} - sum(overlap_s)",
                exact_match="bool_or(same_type AND same_times)",
            )
        )
    )
