"""Telemetry completeness metrics and reporting gap detection."""

from pyspark.sql import DataFrame

from voltspan.functions.battery import (
    SAMPLE_INTERVAL_S,
    SAMPLES_PER_DAY,
    expected_samples,
    format_percent,
    percent,
)
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import lag_value
from voltspan.functions.times import (
    DAY_S,
    HOUR_S,
    DateRange,
    date_of,
    epoch_seconds,
    floor_time,
    seconds_between,
)
from voltspan.operators.joins import lookup_join
from voltspan.operators.readings import (
    IS_USABLE,
    build_reading_timeline,
    filter_usable_readings,
    within,
)


def completeness(
    readings: DataFrame, date_range: DateRange, samples_per_day: int = SAMPLES_PER_DAY
) -> DataFrame:
    """Compute the percentage of expected readings each vehicle sent in the range, with a report line.

    Duplicates are counted, so ``pct`` can exceed 100. Vehicles with no readings are omitted.
    """
    expected_count = expected_samples(
        f"DATE '{date_range.first}'", f"DATE '{date_range.last}'", samples_per_day
    )
    by_vehicle = within(filter_usable_readings(readings), date_range).groupBy(
        "vehicle_id"
    )
    return derive(
        by_vehicle.agg(*aliased_columns(actual="count(*)", expected=expected_count)),
        pct=percent("actual", "expected"),
        report=format_percent("vehicle_id", "actual", "expected"),
    )


def compute_period_expectations(
    readings: DataFrame, periods: DataFrame, samples_per_day: int = SAMPLES_PER_DAY
) -> DataFrame:
    """Compute each period's ``expected`` readings per vehicle, reporting vehicle count and mean actual count.

    ``expected`` is null if a period is missing either date or ends before it starts.
    """
    by_period = completeness_by_period(readings, periods, samples_per_day).groupBy(
        "period_id"
    )
    expected_count = f"IF(start_date <= end_date, {expected_samples('start_date', 'end_date', samples_per_day)}, NULL)"
    fleet_stats = by_period.agg(
        *aliased_columns(vehicles="count(*)", mean_actual="avg(actual)")
    )
    return (
        derive(periods, expected=expected_count)
        .join(fleet_stats, "period_id", "left")
        .fillna({"vehicles": 0})
    )


def completeness_by_period(
    readings: DataFrame, periods: DataFrame, samples_per_day: int = SAMPLES_PER_DAY
) -> DataFrame:
    """Compute completeness for possibly overlapping periods from daily counts per vehicle.

    Daily counts are equi-joined to periods on the month to avoid a nested loop join.
    """
    daily_counts = (
        filter_usable_readings(readings)
        .groupBy("vehicle_id", *aliased_columns(day=date_of("ts")))
        .count()
    )
    period_months = derive(
        periods.where("start_date <= end_date"),
        expected=expected_samples("start_date", "end_date", samples_per_day),
        month="explode(sequence(trunc(start_date, 'MONTH'), end_date, INTERVAL 1 MONTH))",
    )
    return (
        lookup_join(
            derive(daily_counts, month="trunc(day, 'MONTH')"),
            period_months,
            "month",
            spread_by=["vehicle_id"],
        )
        .where("day BETWEEN start_date AND end_date")
        .groupBy("period_id", "vehicle_id")
        .agg(
            *aliased_columns(
                actual="sum(count)",
                expected="max(expected)",
                pct=percent("sum(count)", "max(expected)"),
            )
        )
    )


def daily_completeness(
    readings: DataFrame, interval_s: int = SAMPLE_INTERVAL_S
) -> DataFrame:
    """Compute the reading count, sampling slot coverage and longest gap per vehicle and day.

    The collected set holds at most 86,400 values (one per second), regardless of the reading count.
    """
    daily_readings = (
        filter_usable_readings(readings)
        .groupBy("vehicle_id", *aliased_columns(reading_date=date_of("ts")))
        .agg(
            *aliased_columns(
                actual="count(*)",
                seconds=f"sort_array(collect_set(INT(pmod({epoch_seconds('ts')}, {DAY_S}))))",
            )
        )
    )
    coverage = derive(
        daily_readings,
        slots=f"BIGINT(size(array_distinct(transform(seconds, s -> s DIV {interval_s}))))",
        silences=f"zip_with(array(0) || seconds, seconds || array({DAY_S}), (a, b) -> b - a)",
    )
    expected_count = DAY_S // interval_s
    return coverage.select(
        "vehicle_id",
        "reading_date",
        "actual",
        *aliased_columns(
            pct=percent("actual", expected_count),
            slots="slots",
            slot_pct=percent("slots", expected_count),
            longest_silence_s="BIGINT(array_max(silences))",
        ),
    )


def count_hourly_readings(readings: DataFrame) -> DataFrame:
    """Count usable readings per vehicle and clock hour, including duplicates."""
    by_hour = filter_usable_readings(readings).groupBy(
        "vehicle_id", *aliased_columns(hour_start=floor_time("ts", HOUR_S))
    )
    return by_hour.agg(*aliased_columns(actual="count(*)"))


def reporting_gaps(
    readings: DataFrame, interval_s: int = SAMPLE_INTERVAL_S
) -> DataFrame:
    """Return each gap between consecutive readings with at least one missed sample, and its SOC change."""
    soc_timeline = build_reading_timeline(readings).select("soc")
    with_previous = soc_timeline.scan(
        gap_start_ts=lag_value("ts"), soc_before=lag_value("soc")
    )
    gaps = derive(with_previous.rows, gap_s=seconds_between("gap_start_ts", "ts"))
    return gaps.where(f"gap_s >= {2 * interval_s}").selectExpr(
        "vehicle_id",
        "gap_start_ts",
        "ts AS gap_end_ts",
        "gap_s",
        f"gap_s DIV {interval_s} - 1 AS missed",
        "soc - soc_before AS soc_delta",
    )


def silent_vehicles(
    readings: DataFrame, session_log: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return vehicles that appear in either table but have no usable data in the date range."""
    reading_events = readings.select(
        "vehicle_id", *aliased_columns(ts=f"IF({IS_USABLE}, ts, NULL)")
    )
    session_events = session_log.select(
        "vehicle_id",
        *aliased_columns(ts=f"IF({date_range.starts_after('end_ts')}, end_ts, NULL)"),
    )
    return (
        reading_events.union(session_events)
        .where("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(
            *aliased_columns(
                in_range=f"count_if({date_range.contains('ts')})",
                last_seen_ts=f"max(ts) FILTER (WHERE {date_range.starts_after('ts')})",
                next_seen_ts=f"min(ts) FILTER (WHERE {date_range.ends_before('ts')})",
            )
        )
        .where("in_range = 0")
        .drop("in_range")
    )
