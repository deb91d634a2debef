"""Queries that train a model on the archive's earlier dates and apply it to the later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltspan.models import clusters, pack_faults, soc_rates
from voltspan.models.charging_load import forecast_charging_load
from voltspan.models.next_charge import predict_next_charge
from voltspan.models.pack_life import forecast_pack_life
from voltspan.models.peak_shaving import plan_charging
from voltspan.models.temperature import forecast_temperatures
from voltspan.operators.readings import build_reading_timeline
from voltspan.operators.session_log import get_latest_sessions, build_session_timeline
from voltspan.sources.archive import load

# Train/test split dates: each is the first day of its holdout period.
SESSION_CUTOFF = date(2015, 4, 1)
LOAD_CUTOFF = date(2015, 4, 24)
READING_CUTOFF = date(2015, 5, 7)


def _load_sessions(spark: SparkSession, archive: str) -> DataFrame:
    return get_latest_sessions(load(spark, archive, "session_log"))


def charge_duration_model(spark: SparkSession, archive: str) -> DataFrame:
    """Return each held-out charge's predicted duration, as of its start, and its actual duration."""
    return soc_rates.predict_charge_durations(
        _load_sessions(spark, archive), SESSION_CUTOFF
    )


def trip_soc_use_model(spark: SparkSession, archive: str) -> DataFrame:
    """Return predicted and actual SOC consumption for each held-out trip."""
    return soc_rates.predict_trip_soc_use(
        _load_sessions(spark, archive), SESSION_CUTOFF
    )


def next_charge_model(spark: SparkSession, archive: str) -> DataFrame:
    """For each held-out trip, predict the probability that the vehicle charges before driving again."""
    return predict_next_charge(
        build_session_timeline(load(spark, archive, "session_log")), SESSION_CUTOFF
    )


def temperature_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Return predicted and actual battery temperature ten minutes after each held-out reading."""
    return forecast_temperatures(load(spark, archive, "readings"), READING_CUTOFF)


def charging_load_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Forecast the fleet's charge starts for each hour of the held-out week."""
    return forecast_charging_load(_load_sessions(spark, archive), LOAD_CUTOFF)


def charging_peak_shaving(spark: SparkSession, archive: str) -> DataFrame:
    """Schedule each charge across the vehicle's parked time to flatten the hourly load."""
    return plan_charging(build_session_timeline(load(spark, archive, "session_log")))


def usage_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster vehicles into four groups by driving and charging behaviour."""
    return clusters.cluster_vehicles_by_usage(_load_sessions(spark, archive))


def pack_fault_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Score each battery's deviation from the fleet baseline, to select packs for inspection."""
    return pack_faults.score_pack_faults(load(spark, archive, "readings"))


def pack_life_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Forecast each battery's end of life from its capacity trend, cycle depth and temperature."""
    timeline = build_reading_timeline(load(spark, archive, "readings"))
    return forecast_pack_life(timeline, _load_sessions(spark, archive))
