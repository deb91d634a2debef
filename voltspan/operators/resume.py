"""Incremental processing of new readings from saved per-vehicle state.

A vehicle's state is a single row that sorts before its new readings. Initial and incremental runs therefore
share the same windows, and a hot vehicle is split across tasks in a micro-batch just as in a batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltspan.functions.battery import direction, mode_name
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import running_max, total
from voltspan.operators.sessions import (
    SAVED_STATE_TYPE,
    SessionRule,
    detect_spans,
    build_resume_points,
)
from voltspan.operators.timeline import Timeline
from voltspan.schemas import READINGS_SCHEMA

DETECTOR_STATE_SCHEMA = f"{READINGS_SCHEMA}, saved {SAVED_STATE_TYPE}, received BIGINT"

IS_LATE = "ts < newest_ts"


def arrivals(
    state_df: DataFrame, readings: DataFrame, order_cols: Sequence[str]
) -> Timeline:
    """Return each vehicle's state row, then its new readings in arrival order, with the running max ``newest_ts``.

    ``is_new`` distinguishes readings from state rows. ``received`` is the vehicle's total reading count,
    including earlier batches if the state row stores that count.
    """
    combined_df = derive(readings, is_new="true", received="1L")
    combined_df = combined_df.unionByName(
        derive(state_df, is_new="false"), allowMissingColumns=True
    )
    return Timeline.of(combined_df, ("is_new", *order_cols)).scan(
        newest_ts=running_max("ts"), received=total("received")
    )


def resume_timeline(
    state_df: DataFrame, readings: DataFrame, order_cols: Sequence[str]
) -> Timeline:
    """Return the :func:`arrivals` timeline with late readings dropped."""
    return arrivals(state_df, readings, order_cols).where(f"NOT {IS_LATE}")


def resume_span_detection(
    state_df: DataFrame,
    readings: DataFrame,
    order_cols: Sequence[str],
    rule: SessionRule,
) -> DataFrame:
    """Resume session detection from the output of :func:`extract_detector_states`.

    The result contains the sessions closed in this batch and each vehicle's open span.
    """
    return detect_spans(
        resume_timeline(state_df, readings, order_cols), rule, per_vehicle=["received"]
    )


def extract_detector_states(spans: DataFrame) -> DataFrame:
    """Extract the state for the next batch from the output of :func:`resume_span_detection`."""
    return build_resume_points(spans, per_vehicle=["received"])


def vehicle_states(state_df: DataFrame) -> DataFrame:
    """Flatten the output of :func:`extract_detector_states` into human-readable columns."""
    return state_df.select(
        "vehicle_id",
        *aliased_columns(
            mode=f"IF(saved.opening IS NULL, 'unknown', {mode_name(direction('saved.opening.current_a'))})",
            counter="saved.counter",
            open_start_ts="saved.opening.ts",
            open_start_soc="saved.opening.soc",
            last_ts="ts",
            last_soc="soc",
            late_rows="received - saved.readings",
        ),
    )
