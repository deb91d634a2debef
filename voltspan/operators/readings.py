"""Basic operations on typed readings: validation, ordering, per-vehicle counts, deduplication and resampling."""

from pyspark.sql import DataFrame

from voltspan.functions.battery import SAMPLE_INTERVAL_S, is_finite
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import lead_value, running_count
from voltspan.functions.times import (
    HOUR_S,
    DateRange,
    add_seconds,
    epoch_seconds,
    floor_time,
    seconds_between,
)
from voltspan.operators.task_sizes import aggregate_high_cardinality
from voltspan.operators.timeline import Timeline
from voltspan.schemas import SENSOR_COLUMNS

IS_USABLE = f"vehicle_id IS NOT NULL AND ts IS NOT NULL AND {is_finite('current_a')} AND {is_finite('soc')}"
TIME_ORDER = ("ts", "seq")

# Maximum time to forward-fill a reading when subsequent readings are missing.
MAX_HOLD_S = 300


def filter_usable_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null vehicle ID and timestamp and a finite current and SOC."""
    return readings.where(IS_USABLE)


def within(readings: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter readings to the given date range."""
    return readings.where(date_range.contains("ts"))


def build_reading_timeline(readings: DataFrame) -> Timeline:
    """Order each vehicle's usable readings by event time, breaking ties by arrival. Duplicates are kept."""
    return Timeline.of(filter_usable_readings(readings), TIME_ORDER)


def held_seconds(next_ts: str, max_hold_s: int = MAX_HOLD_S) -> str:
    """Return a SQL expression for the seconds until the next reading, or 0 if the gap exceeds ``max_hold_s``."""
    gap_s = seconds_between("ts", next_ts)
    return f"IF({gap_s} <= {max_hold_s}, {gap_s}, 0)"


def count_by_vehicle(readings: DataFrame) -> DataFrame:
    """Count total and usable (``actual``) rows per vehicle, with summary statistics for the usable rows."""
    return (
        readings.where("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(
            *aliased_columns(
                total_rows="count(*)",
                actual=f"count_if({IS_USABLE})",
                negative_rows=f"count_if({IS_USABLE} AND current_a < 0)",
                no_temp_rows=f"count_if({IS_USABLE} AND (temp_max IS NULL OR temp_min IS NULL))",
                first_ts=f"min(ts) FILTER (WHERE {IS_USABLE})",
                last_ts=f"max(ts) FILTER (WHERE {IS_USABLE})",
            )
        )
    )


def latest_reading(readings: DataFrame) -> DataFrame:
    """Return each vehicle's latest usable reading by event time."""
    return (
        filter_usable_readings(readings)
        .groupBy("vehicle_id")
        .agg(*aliased_columns(last="max(struct(ts, seq, soc))"))
        .select(
            "vehicle_id",
            *aliased_columns(
                last_seq="last.seq", last_ts="last.ts", last_soc="last.soc"
            ),
        )
    )


def build_vehicle_history(readings: DataFrame) -> DataFrame:
    """Return every usable reading with ``pos``, its row number in the vehicle's history.

    Histories stay flat because an array per vehicle would have to fit into one row.
    """
    numbered = build_reading_timeline(readings).scan(pos=running_count())
    return numbered.rows.select("vehicle_id", "pos", "seq", "ts", *SENSOR_COLUMNS)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by vehicle and timestamp, keeping the last to arrive and flagging conflicts."""
    conflict_conditions = [
        f"NOT min({name}) <=> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in SENSOR_COLUMNS
    ]
    return aggregate_high_cardinality(
        filter_usable_readings(readings),
        ("vehicle_id", "ts"),
        seq="max(seq)",
        **{name: f"max_by({name}, seq)" for name in SENSOR_COLUMNS},
        copies="count(*)",
        conflicting=" OR ".join(conflict_conditions),
    )


def resample_readings(
    readings: DataFrame, step_s: int = SAMPLE_INTERVAL_S, max_hold_s: int = MAX_HOLD_S
) -> DataFrame:
    """Resample to a regular time grid, forward-filling each reading while its age is below ``max_hold_s``."""
    fill_ranges_df = derive(
        build_reading_timeline(readings).scan(next_ts=lead_value("ts")).rows,
        first_age=f"pmod(-{epoch_seconds('ts')}, {step_s})",
        last_age=f"least({seconds_between('ts', 'next_ts')}, {max_hold_s}) - 1",
    ).where("first_age <= last_age")
    return derive(
        fill_ranges_df, age_s=f"explode(sequence(first_age, last_age, {step_s}))"
    ).select(
        "vehicle_id",
        *aliased_columns(grid_ts=add_seconds("ts", "age_s")),
        "age_s",
        *SENSOR_COLUMNS,
    )


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate readings per vehicle and clock hour, for charts and long-term retention."""
    return (
        filter_usable_readings(readings)
        .groupBy("vehicle_id", *aliased_columns(hour_start=floor_time("ts", HOUR_S)))
        .agg(
            *aliased_columns(
                reading_count="count(*)",
                min_current_a="min(current_a)",
                max_current_a="max(current_a)",
                mean_abs_current_a="avg(abs(current_a))",
                first_soc="min_by(soc, struct(ts, seq))",
                last_soc="max_by(soc, struct(ts, seq))",
                temp_max="max(temp_max)",
                temp_min="min(temp_min)",
            )
        )
    )
