"""Fleet usage and battery wear queries over the session log."""

from pyspark.sql import DataFrame, SparkSession

from voltspan.operators import ownership, thermal, usage, wear
from voltspan.operators.session_log import (
    get_latest_sessions,
    build_session_timeline,
    filter_valid_writes,
)
from voltspan.sources.archive import load


def daily_vehicle_usage(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate charging and driving time per vehicle and calendar day."""
    return usage.daily_vehicle_usage(
        get_latest_sessions(load(spark, archive, "session_log"))
    )


def vehicle_timeline(spark: SparkSession, archive: str) -> DataFrame:
    """Return non-overlapping charge, discharge and idle intervals for each vehicle."""
    return ownership.vehicle_timeline(
        get_latest_sessions(load(spark, archive, "session_log"))
    )


def charge_cycles(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate trip count, driving time and SOC consumed between each charge and the next."""
    return usage.charge_cycles(
        build_session_timeline(load(spark, archive, "session_log"))
    )


def concurrent_charging(spark: SparkSession, archive: str) -> DataFrame:
    """Count concurrently charging vehicles per hour, to size chargers and the grid connection."""
    return usage.concurrent_charging(
        build_session_timeline(load(spark, archive, "session_log"))
    )


def weekly_usage_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate charges and trips by start weekday and hour."""
    return usage.weekly_usage_profile(
        get_latest_sessions(load(spark, archive, "session_log"))
    )


def fleet_usage_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up stored sessions into daily, monthly and grand totals."""
    return usage.fleet_usage_totals(
        get_latest_sessions(load(spark, archive, "session_log"))
    )


def overlapping_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Find groups of stored sessions that overlap because two jobs write to the same table."""
    return usage.overlapping_sessions(
        build_session_timeline(load(spark, archive, "session_log"))
    )


def approx_active_vehicles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate distinct active vehicles per day and over trailing 7-day and 30-day windows."""
    return usage.approx_active_vehicles(
        filter_valid_writes(load(spark, archive, "session_log"))
    )


def hottest_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten sessions by maximum temperature for each day and session type."""
    return thermal.hottest_sessions(
        get_latest_sessions(load(spark, archive, "session_log"))
    )


def parked_soc_loss(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each battery's rate of SOC loss while the vehicle is parked."""
    return wear.parked_soc_loss(
        build_session_timeline(load(spark, archive, "session_log"))
    )


def equivalent_full_cycles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute weekly battery wear as equivalent full cycles and deep discharges."""
    return wear.equivalent_full_cycles(
        get_latest_sessions(load(spark, archive, "session_log"))
    )


def drain_rate_trend(spark: SparkSession, archive: str) -> DataFrame:
    """Fit a linear trend to each battery's SOC drain rate over time."""
    return wear.drain_rate_trend(
        get_latest_sessions(load(spark, archive, "session_log"))
    )


def low_soc_risk(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each vehicle's probability of reaching low SOC within its next 20 sessions."""
    return wear.low_soc_risk(get_latest_sessions(load(spark, archive, "session_log")))
