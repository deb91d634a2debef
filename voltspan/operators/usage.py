"""Fleet driving and charging metrics, computed from the current sessions (see ``session_log``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import lead_value, last_non_null, running_max
from voltspan.functions.times import (
    DAY_S,
    HOUR_S,
    add_seconds,
    date_of,
    floor_time,
    seconds_between,
)
from voltspan.operators.quantiles import median_expr, build_ranked_histogram
from voltspan.operators.timeline import Timeline

# 2^14 registers give a standard error below one percent, and small counts stay nearly exact.
_HLL_PRECISION = 14


def split_intervals_by_period(intervals: DataFrame, period_s: int) -> DataFrame:
    """Split non-empty ``[start_ts, end_ts)`` intervals at every multiple of ``period_s`` seconds.

    Each output row spans ``piece_start`` to ``piece_end`` within the period starting at ``period_start``.
    """
    first_period = floor_time("start_ts", period_s)
    offsets = f"explode(sequence(0L, {seconds_between(first_period, 'end_ts')} - 1, {period_s}))"
    periods = derive(
        derive(intervals, offset_s=offsets),
        period_start=add_seconds(first_period, "offset_s"),
    )
    return derive(
        periods.drop("offset_s"),
        piece_start="greatest(start_ts, period_start)",
        piece_end=f"least(end_ts, {add_seconds('period_start', period_s)})",
    )


def daily_vehicle_usage(sessions: DataFrame) -> DataFrame:
    """Sum active seconds and absolute SOC change per vehicle, day and type, prorating sessions across midnight."""
    duration_expr = seconds_between("piece_start", "piece_end")
    return (
        split_intervals_by_period(sessions.where("length_s > 0"), DAY_S)
        .groupBy(
            "vehicle_id",
            *aliased_columns(usage_date=date_of("period_start")),
            "session_type",
        )
        .agg(
            *aliased_columns(
                sessions="count(*)",
                active_s=f"sum({duration_expr})",
                soc_moved=f"sum(abs(end_soc - start_soc) * {duration_expr} / length_s)",
            )
        )
    )


def charge_cycles(sessions: Timeline) -> DataFrame:
    """Aggregate the trips between each charge and the vehicle's next charge."""
    charge_start_expr = "IF(session_type = 'charge', start_ts, NULL)"
    is_trip = "session_type = 'discharge'"
    return (
        sessions.scan(
            charge_ts=last_non_null(charge_start_expr),
            next_charge_ts=lead_value(charge_start_expr),
        )
        .rows.where("charge_ts IS NOT NULL")
        .groupBy("vehicle_id", "charge_ts")
        .agg(
            *aliased_columns(
                charged_to_soc="max(end_soc) FILTER (WHERE session_type = 'charge')",
                next_charge_ts="max(next_charge_ts)",
                trips=f"count_if({is_trip})",
                trip_s=f"sum(IF({is_trip}, length_s, 0))",
                soc_used=f"sum(IF({is_trip}, start_soc - end_soc, 0))",
            )
        )
    )


def concurrent_charging(sessions: Timeline) -> DataFrame:
    """Compute the peak number of concurrently charging vehicles and total charging seconds per clock hour.

    Each vehicle's charges are trimmed to remove overlaps, then split at hour boundaries. Each hour's
    sweep-line pass is therefore independent of the others and has at most one row per second.
    """
    charges = sessions.where("session_type = 'charge' AND length_s > 0").scan(
        busy_until=running_max("end_ts", before=True)
    )
    disjoint_charges = derive(charges.rows, start_ts="greatest(start_ts, busy_until)")
    deltas = (
        split_intervals_by_period(disjoint_charges.where("start_ts < end_ts"), HOUR_S)
        .selectExpr(
            "period_start AS hour_start",
            "stack(2, piece_start, 1, piece_end, -1) AS (ts, change)",
        )
        .groupBy("hour_start", "ts")
        .agg(*aliased_columns(change="sum(change)"))
    )
    concurrency = derive(
        deltas,
        vehicles="sum(change) OVER (PARTITION BY hour_start ORDER BY ts)",
        remaining_s=f"{HOUR_S} - {seconds_between('hour_start', 'ts')}",
    )
    return concurrency.groupBy("hour_start").agg(
        *aliased_columns(
            peak_vehicles="max(vehicles)",
            peak_ts="max_by(ts, struct(vehicles, remaining_s))",
            vehicle_seconds="sum(change * remaining_s)",
        )
    )


def overlapping_sessions(sessions: Timeline) -> DataFrame:
    """Find each vehicle's groups of transitively overlapping sessions and their double-counted seconds."""
    overlap_groups = (
        sessions.where("length_s > 0")
        .scan(busy_until=running_max("end_ts", before=True))
        .scan(group_start_ts=last_non_null("IF(start_ts < busy_until, NULL, start_ts)"))
    )
    return (
        overlap_groups.rows.groupBy("vehicle_id", "group_start_ts")
        .agg(
            *aliased_columns(
                group_end_ts="max(end_ts)",
                sessions="count(*)",
                excess_s=f"sum(length_s) - {seconds_between('group_start_ts', 'max(end_ts)')}",
                mixed_types="min(session_type) <> max(session_type)",
            )
        )
        .where("sessions > 1")
    )


def weekly_usage_profile(sessions: DataFrame) -> DataFrame:
    """Compute session count, mean starting SOC and median duration per type and starting hour of the week."""
    group_keys = ["session_type", "iso_weekday", "start_hour"]
    session_starts = derive(
        sessions.where("length_s >= 0"),
        iso_weekday="weekday(start_ts) + 1",
        start_hour="hour(start_ts)",
    )
    profile = (
        build_ranked_histogram(
            session_starts, group_keys, "length_s", soc_total="sum(start_soc)"
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                sessions="sum(copies)",
                mean_start_soc="sum(soc_total) / sum(copies)",
                median_s=median_expr("length_s"),
            )
        )
    )
    type_share = aliased_columns(
        type_share="sessions / sum(sessions) OVER (PARTITION BY session_type)"
    )
    return profile.select(
        *group_keys, "sessions", *type_share, "mean_start_soc", "median_s"
    )


def fleet_usage_totals(sessions: DataFrame) -> DataFrame:
    """Roll up daily vehicle aggregates into session totals per type for each day, each month and ``all``."""
    vehicle_days = (
        sessions.where("length_s >= 0")
        .groupBy(
            "vehicle_id",
            "session_type",
            *aliased_columns(day=f"STRING({date_of('start_ts')})"),
        )
        .agg(
            *aliased_columns(
                sessions="count(*)",
                total_min="sum(length_s DIV 60)",
                soc_moved="sum(abs(end_soc - start_soc))",
            )
        )
    )
    return (
        derive(vehicle_days, period_label="explode(array(day, left(day, 7), 'all'))")
        .groupBy("period_label", "session_type")
        .agg(
            *aliased_columns(
                sessions="sum(sessions)",
                vehicles="count(DISTINCT vehicle_id)",
                total_min="sum(total_min)",
                soc_moved="sum(soc_moved)",
            )
        )
    )


def approx_active_vehicles(
    session_writes: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct vehicles over trailing windows of ``window_days`` days, for each day with a session.

    Each day is aggregated to one HyperLogLog sketch, which is merged into every window containing that day.
    IDs are hashed first because the sketch ignores empty strings.
    """
    daily_sketches = session_writes.groupBy(
        *aliased_columns(day=date_of("start_ts"))
    ).agg(
        *aliased_columns(
            sketch=f"hll_sketch_agg(xxhash64(vehicle_id), {_HLL_PRECISION})"
        )
    )
    estimate_exprs = {
        f"vehicles_{days}d": f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, sketch, NULL)))"
        for days in window_days
    }
    return (
        derive(daily_sketches, age=f"explode(sequence(0, {max(window_days) - 1}))")
        .groupBy(*aliased_columns(active_date="date_add(day, age)"))
        .agg(*aliased_columns(**estimate_exprs, is_active="min(age) = 0"))
        .where("is_active")
        .drop("is_active")
    )
