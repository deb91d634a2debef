"""Build a contiguous timeline per vehicle from stored sessions that may overlap."""

from collections.abc import Iterator
from itertools import chain
from math import inf

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import lead_value, last_non_null, lag_value
from voltspan.functions.times import DAY_S, EPOCH, add_seconds, epoch_seconds
from voltspan.operators.sweep import map_sorted_groups
from voltspan.operators.timeline import Timeline
from voltspan.workspace import stage


def vehicle_timeline(sessions: DataFrame) -> DataFrame:
    """Return each vehicle's charge, discharge and idle intervals, from its first session start to its last end.

    Where sessions overlap, the latest start takes precedence, so an outer session resumes after a nested
    one. Start times must be unique per vehicle, and sessions without a positive duration are ignored.
    Overlaps are resolved per day to limit the work per key, then intervals split across days are merged.
    """
    epoch_df = derive(
        sessions.where("end_ts > start_ts"),
        owner=epoch_seconds("start_ts"),
        end=epoch_seconds("end_ts"),
    )
    daily_df = derive(
        epoch_df,
        day=f"explode(sequence(floor(owner / {DAY_S}), floor((end - 1) / {DAY_S})))",
    )
    clipped_df = derive(
        daily_df,
        start=f"greatest(owner, day * {DAY_S})",
        end=f"least(end, (day + 1) * {DAY_S})",
    )
    value_cols = ["start", "end", "owner", "session_type"]
    schema = "start BIGINT, end BIGINT, owner BIGINT, state STRING"
    segments_df = stage(
        map_sorted_groups(
            clipped_df,
            ["vehicle_id", "day"],
            ["owner"],
            value_cols,
            _resolve_overlaps,
            schema,
        ),
        "pieces",
    )
    is_start = "NOT (owner <=> owner_before)"
    intervals_df = (
        Timeline.of(segments_df, ["start"])
        .scan(
            owner_before=lag_value("owner"),
            end_before=lag_value("end"),
            owner_after=lead_value("owner"),
        )
        .scan(
            since=last_non_null(f"IF({is_start}, start, NULL)"),
            idle_since=last_non_null(f"IF({is_start}, end_before, NULL)"),
        )
        .rows.where("NOT (owner <=> owner_after)")
    )
    with_idle_expr = "stack(2, since, end, state, owner, idle_since, since, 'idle', NULL) AS (start, end, state, owner)"
    return (
        intervals_df.selectExpr("vehicle_id", with_idle_expr)
        .where("end > start")
        .select(
            "vehicle_id",
            *aliased_columns(
                from_ts=add_seconds(EPOCH, "start"),
                to_ts=add_seconds(EPOCH, "end"),
                length_s="end - start",
            ),
            "state",
            *aliased_columns(session_start_ts=add_seconds(EPOCH, "owner")),
        )
    )


def _resolve_overlaps(sessions: Iterator[tuple]) -> Iterator[tuple]:
    """Yield non-overlapping segments from sessions sorted by start, keeping those that may resume on a stack."""
    stack, cursor = [], -inf
    for start, *session in chain(sessions, [(inf,)]):
        while stack and cursor < start:
            end, session_start, state = stack[-1]
            if end > cursor:
                yield cursor, min(end, start), session_start, state
                cursor = min(end, start)
            else:
                stack.pop()
        stack.append(session)
        cursor = start
