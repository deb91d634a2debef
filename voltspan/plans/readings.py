"""Volume, completeness, data quality and temperature queries over typed readings."""

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.battery import direction
from voltspan.functions.columns import aliased_columns
from voltspan.functions.times import format_time
from voltspan.operators import (
    completeness,
    energy,
    quality,
    rainflow,
    readings,
    thermal,
)
from voltspan.plans import REPORT_DAYS
from voltspan.sinks.readings import HourlyTable, write_histories
from voltspan.sources.archive import load
from voltspan.workspace import scratch_path


def filter_date_range(spark: SparkSession, archive: str) -> DataFrame:
    """Return all readings in the report period, including unusable ones."""
    return readings.within(load(spark, archive, "readings"), REPORT_DAYS)


def current_direction(spark: SparkSession, archive: str) -> DataFrame:
    """Return the sign of each usable reading's current: -1 into the battery, otherwise 1."""
    usable_df = readings.filter_usable_readings(load(spark, archive, "readings"))
    return usable_df.select(
        "seq", "vehicle_id", "current_a", *aliased_columns(sign=direction())
    )


def format_event_time(spark: SparkSession, archive: str) -> DataFrame:
    """Format each reading's timestamp as the zero-padded string used in row keys and cells."""
    return load(spark, archive, "readings").select(
        "seq", "ts", *aliased_columns(time_text=format_time("ts"))
    )


def count_by_vehicle(spark: SparkSession, archive: str) -> DataFrame:
    """Count total and usable readings per vehicle across all dates."""
    return readings.count_by_vehicle(load(spark, archive, "readings"))


def latest_reading(spark: SparkSession, archive: str) -> DataFrame:
    """Return the timestamp and SOC of each vehicle's latest reading."""
    return readings.latest_reading(load(spark, archive, "readings"))


def vehicle_history(spark: SparkSession, archive: str) -> DataFrame:
    """Export every vehicle's readings in time order, and read the export back."""
    history_df = readings.build_vehicle_history(load(spark, archive, "readings"))
    return write_histories(history_df, scratch_path(spark, "histories"))


def dedupe_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate readings by vehicle and second, flagging conflicting values."""
    return readings.dedupe_readings(load(spark, archive, "readings"))


def resample_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Resample readings to a 30-second grid, forward-filling values less than five minutes old."""
    return readings.resample_readings(load(spark, archive, "readings"))


def hourly_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Write one aggregate row per vehicle and hour, and read the table back."""
    table = HourlyTable(spark, scratch_path(spark, "hourly"))
    table.replace_dates(
        readings.hourly_rollup(load(spark, archive, "readings")), "all-dates"
    )
    return table.read()


def expected_samples(spark: SparkSession, archive: str) -> DataFrame:
    """Return the expected and mean actual reading count per vehicle for each report period."""
    periods_df = load(spark, archive, "report_periods")
    return completeness.compute_period_expectations(
        load(spark, archive, "readings"), periods_df
    )


def format_percent(spark: SparkSession, archive: str) -> DataFrame:
    """Format a completeness report line for each vehicle with typed readings in the report period."""
    report_df = completeness.completeness(load(spark, archive, "readings"), REPORT_DAYS)
    return report_df.select("vehicle_id", "report")


def completeness_by_period(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each vehicle's completeness for every report period."""
    periods_df = load(spark, archive, "report_periods")
    return completeness.completeness_by_period(
        load(spark, archive, "readings"), periods_df
    )


def daily_completeness(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily completeness per vehicle, plus time slot coverage, which duplicates cannot inflate."""
    return completeness.daily_completeness(load(spark, archive, "readings"))


def reporting_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps in each vehicle's readings and the SOC change across each gap."""
    return completeness.reporting_gaps(load(spark, archive, "readings"))


def silent_vehicles(spark: SparkSession, archive: str) -> DataFrame:
    """Find known vehicles missing from the completeness report because they sent no usable readings."""
    session_log_df = load(spark, archive, "session_log")
    return completeness.silent_vehicles(
        load(spark, archive, "readings"), session_log_df, REPORT_DAYS
    )


def late_readings_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report the count and lateness of out-of-order readings per vehicle."""
    return quality.late_readings_report(load(spark, archive, "readings"))


def soc_jumps(spark: SparkSession, archive: str) -> DataFrame:
    """Find readings whose SOC is out of range or jumps implausibly."""
    return quality.detect_soc_faults(load(spark, archive, "readings"))


def frozen_sensor_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Find runs of stuck sensor values, which make a vehicle's data falsely appear complete."""
    return quality.detect_frozen_runs(load(spark, archive, "readings"))


def overheat_episodes(spark: SparkSession, archive: str) -> DataFrame:
    """Find intervals in which a battery stayed at 45 degrees or more, with their peak temperature."""
    return thermal.overheat_episodes(load(spark, archive, "readings"))


def temperature_spread_ranking(spark: SparkSession, archive: str) -> DataFrame:
    """Rank batteries by the temperature spread between their hottest and coldest probes."""
    return thermal.rank_by_temperature_spread(load(spark, archive, "readings"))


def soc_temperature_exposure(spark: SparkSession, archive: str) -> DataFrame:
    """Sum the time each battery spent in each SOC and temperature band."""
    timeline = readings.build_reading_timeline(load(spark, archive, "readings"))
    return thermal.soc_temperature_exposure(timeline)


def soc_rainflow_cycles(spark: SparkSession, archive: str) -> DataFrame:
    """Count each battery's rainflow cycles by depth, counting nested partial cycles separately."""
    return rainflow.count_rainflow_cycles(
        readings.build_reading_timeline(load(spark, archive, "readings"))
    )


def approx_current_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each battery's typical and peak current in both directions using approximate quantiles."""
    return energy.approx_current_quantiles(load(spark, archive, "readings"))
