"""Detect and repair reading timestamps produced by a reset or stuck clock."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltspan.functions.battery import SAMPLE_INTERVAL_S
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import (
    lead_value,
    last_non_null,
    lag_value,
    running_count,
    next_non_null,
)
from voltspan.functions.times import DAY_S, add_seconds, seconds_between
from voltspan.operators.telemetry import get_accepted_readings, parse_lines
from voltspan.operators.timeline import Timeline
from voltspan.schemas import SENSOR_COLUMNS
from voltspan.workspace import save, stage

MAX_AGE_S = 30 * DAY_S
MIN_STUCK_READINGS = 10

_LINE_KEY = ["file_id", "line_no"]


@dataclass(frozen=True)
class ClockRepair:
    """The detected ``faults`` and stored output. Each line appears once, in ``readings`` or ``quarantine``."""

    readings: DataFrame
    quarantine: DataFrame
    faults: DataFrame


def repair_clocks(
    lines_df: DataFrame, target_path: str, quarantine_path: str
) -> ClockRepair:
    """Write archived lines as typed readings with repaired timestamps, keeping the original in ``stated_ts``.

    Rejected lines go to ``quarantine_path``, as do lines that cannot be repaired (with the reason ``clock``).
    """
    parsed_df = stage(parse_lines(lines_df), "lines")
    checked_df = stage(
        detect_clock_faults(get_accepted_readings(parsed_df)), "judged-clocks"
    )
    is_unrepairable = "fault IS NOT NULL AND repaired_ts IS NULL"
    ts_columns = aliased_columns(ts="coalesce(repaired_ts, ts)", stated_ts="ts")
    readings_df = checked_df.where(f"NOT ({is_unrepairable})").select(
        *_LINE_KEY, "vehicle_id", *ts_columns, "fault", *SENSOR_COLUMNS
    )
    unrepairable_df = derive(
        parsed_df.join(
            stage(checked_df.where(is_unrepairable).select(*_LINE_KEY), "timeless"),
            _LINE_KEY,
        ),
        reason="'clock'",
    )
    rejected_df = (
        parsed_df.where("reason IS NOT NULL")
        .unionByName(unrepairable_df)
        .select(*lines_df.columns, "reason")
    )
    faults_df = checked_df.where("fault IS NOT NULL").select(
        *_LINE_KEY, "vehicle_id", "ts", "fault", "repaired_ts"
    )
    return ClockRepair(
        save(readings_df, target_path), save(rejected_df, quarantine_path), faults_df
    )


def detect_clock_faults(readings_df: DataFrame) -> DataFrame:
    """Add ``fault`` and ``repaired_ts`` to file readings, processed in the order they were sent.

    A timestamp after the file's arrival, or more than ``MAX_AGE_S`` before it, is flagged ``reset``. In a run
    of at least ``MIN_STUCK_READINGS`` identical timestamps, all but the first are flagged ``stuck``.
    Consecutive faulty readings are spaced at the sampling interval after the previous valid reading, or
    interpolated if they would not fit before the next. Without a previous valid reading, ``repaired_ts`` is null.
    """
    age_s = seconds_between("ts", "arrived_at")
    run_end = "IF(ts <=> ts_after, NULL, pos)"
    is_stuck = f"pos > run_start AND coalesce({run_end}, later_end) - run_start + 1 >= {MIN_STUCK_READINGS}"
    valid_reading = "IF(fault IS NULL, struct(pos, ts), NULL)"
    timeline = (
        Timeline.of(readings_df, ("arrived_at", *_LINE_KEY))
        .scan(pos=running_count(), ts_before=lag_value("ts"), ts_after=lead_value("ts"))
        .scan(
            run_start=last_non_null("IF(ts <=> ts_before, NULL, pos)"),
            later_end=next_non_null(run_end),
        )
        .derive(
            fault=f"CASE WHEN {age_s} NOT BETWEEN 0 AND {MAX_AGE_S} THEN 'reset' WHEN {is_stuck} THEN 'stuck' END"
        )
        .scan(a=last_non_null(valid_reading), b=next_non_null(valid_reading))
    )
    interpolated_offset_s = f"IF(b.ts > a.ts, (pos - a.pos) * {seconds_between('a.ts', 'b.ts')} DIV (b.pos - a.pos), NULL)"
    repaired_ts = add_seconds(
        "a.ts", f"least((pos - a.pos) * {SAMPLE_INTERVAL_S}, {interpolated_offset_s})"
    )
    return timeline.rows.select(
        *readings_df.columns,
        "fault",
        *aliased_columns(repaired_ts=f"IF(fault IS NULL, NULL, {repaired_ts})"),
    )
