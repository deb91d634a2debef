"""Data quality checks for issues that pass validation: late arrivals, SOC jumps and frozen sensors."""

from pyspark.sql import DataFrame

from voltspan.functions.battery import soc_in_range
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import (
    last_non_null,
    lag_value,
    running_count,
    running_max,
)
from voltspan.functions.times import HOUR_S, seconds_between
from voltspan.operators.quantiles import median_expr, build_ranked_histogram
from voltspan.operators.readings import build_reading_timeline, filter_usable_readings
from voltspan.operators.timeline import Timeline
from voltspan.schemas import SENSOR_COLUMNS

_IS_FIRST_COPY = "NOT seq <=> seq_before"


def with_lateness(readings: DataFrame) -> DataFrame:
    """Return the usable readings with their lateness in ``behind_s``, which is null for on-time readings.

    A reading is late if it arrives after one from the same vehicle with a later event time.
    """
    by_arrival = Timeline.of(filter_usable_readings(readings), order=["seq"]).scan(
        newest_ts=running_max("ts")
    )
    lateness_expr = f"nullif({seconds_between('ts', 'newest_ts')}, 0)"
    return derive(by_arrival.rows, behind_s=lateness_expr).drop("newest_ts")


def late_readings_report(readings: DataFrame) -> DataFrame:
    """Report the count and delay of each vehicle's late readings, which a streaming job must drop."""
    return (
        build_ranked_histogram(with_lateness(readings), ["vehicle_id"], "behind_s")
        .groupBy("vehicle_id")
        .agg(
            *aliased_columns(
                reading_count="sum(copies)",
                late_rows="max(population)",
                over_hour_rows=f"sum(IF(behind_s > {HOUR_S}, copies, 0))",
                max_behind_s="max(behind_s)",
                median_behind_s=median_expr("behind_s"),
            )
        )
    )


def detect_soc_faults(
    readings: DataFrame, max_step: float = 5, within_s: int = 60
) -> DataFrame:
    """Return readings whose SOC is out of range (``range``) or jumps from the last in-range value (``jump``)."""
    soc_timeline = build_reading_timeline(readings).select("soc")
    with_previous = soc_timeline.scan(
        seq_before=lag_value("seq"),
        prev_ts=last_non_null(f"IF({soc_in_range('soc')}, ts, NULL)", before=True),
        prev_soc=last_non_null(f"IF({soc_in_range('soc')}, soc, NULL)", before=True),
    )
    flagged_df = derive(
        with_previous.rows.where(_IS_FIRST_COPY),
        fault=f"""CASE WHEN NOT {soc_in_range("soc")} THEN 'range'
                       WHEN abs(soc - prev_soc) > {max_step}
                            AND {seconds_between("prev_ts", "ts")} <= {within_s} THEN 'jump' END""",
    )
    return flagged_df.where("fault IS NOT NULL").select(
        "seq", "vehicle_id", "ts", "soc", "prev_ts", "prev_soc", "fault"
    )


def detect_frozen_runs(
    readings: DataFrame, min_readings: int = 10, min_span_s: int = 300
) -> DataFrame:
    """Return long runs of identical sensor values under load. Repeated values are normal for a pack at rest."""
    with_previous = build_reading_timeline(readings).scan(
        **{f"{name}_before": lag_value(name) for name in ("seq", *SENSOR_COLUMNS)}
    )
    has_changed = " OR ".join(
        f"NOT {name} <=> {name}_before" for name in SENSOR_COLUMNS
    )
    return (
        with_previous.where(f"{_IS_FIRST_COPY} AND current_a <> 0")
        .scan(run_no=running_count(has_changed))
        .rows.groupBy("vehicle_id", "run_no")
        .agg(
            *aliased_columns(
                start_ts="min(ts)",
                end_ts="max(ts)",
                reading_count="count(*)",
                current_a="max(current_a)",
                soc="max(soc)",
            )
        )
        .where(f"reading_count >= {min_readings}")
        .where(f"{seconds_between('start_ts', 'end_ts')} >= {min_span_s}")
        .drop("run_no")
    )
