"""Forecast a pack's maximum temperature ten minutes ahead with a linear heat balance model.

Heating scales with the square of the current and ambient cooling with the pack temperature.
Features from the last ten minutes capture their recent net effect on each pack.
"""

from datetime import date

from pyspark.sql import DataFrame

from voltspan.functions.battery import PROBE_MAX_TEMP, is_valid_current
from voltspan.functions.columns import clamp, derive
from voltspan.functions.times import DAY_S, epoch_seconds, time_literal
from voltspan.models.features import (
    fit_least_squares,
    time_of_day_features,
    with_features,
)
from voltspan.operators.readings import dedupe_readings
from voltspan.operators.task_sizes import spread
from voltspan.workspace import stage

HORIZON_S = 600
TOLERANCE_S = 60
LOOK_BACK_S = 600

_FEATURES = (
    "amps * amps",
    "abs(amps)",
    "least(amps, 0)",
    "least(amps, 0) * soc",
    "soc",
    "temp_max",
    "recent_rise",
    "recent_heating",
    *time_of_day_features("ts"),
)


def temperature_examples(readings: DataFrame) -> DataFrame:
    """Add lookback features and the ``actual_temp`` one horizon later, dropping readings without one.

    Deduplicating to one reading per second bounds each vehicle-day window partition. Readings near
    midnight are replicated into the adjacent day so that its window frames are complete.
    """
    look_ahead_s = HORIZON_S + TOLERANCE_S
    valid_readings = readings.where(f"temp_max <= {PROBE_MAX_TEMP}")
    deduped = dedupe_readings(valid_readings).selectExpr(
        "vehicle_id",
        "ts",
        "temp_max",
        f"{epoch_seconds('ts')} AS second",
        f"IF({is_valid_current()}, current_a, 0) AS amps",
        f"{clamp('soc', 0, 100)} AS soc",
    )
    days = f"sequence(floor((second - {look_ahead_s}) / {DAY_S}), floor((second + {LOOK_BACK_S}) / {DAY_S}))"
    window = "PARTITION BY vehicle_id, day ORDER BY second RANGE BETWEEN"
    look_ahead_window = f"{window} {HORIZON_S} FOLLOWING AND {look_ahead_s} FOLLOWING"
    look_back_window = f"{window} {LOOK_BACK_S} PRECEDING AND CURRENT ROW"
    windowed = derive(
        spread(
            derive(deduped, day=f"explode({days})"),
            ("vehicle_id", "day"),
            valid_readings.count(),
        ),
        actual_temp=f"first(temp_max) OVER ({look_ahead_window})",
        recent_rise=f"DOUBLE(temp_max) - first(temp_max) OVER ({look_back_window})",
        recent_heating=f"avg(amps * amps) OVER ({look_back_window})",
    )
    is_original_row = f"day = floor(second / {DAY_S})"
    return windowed.where(f"{is_original_row} AND actual_temp IS NOT NULL").drop(
        "day", "second"
    )


def forecast_temperatures(readings: DataFrame, cutoff: date) -> DataFrame:
    """Train on examples before ``cutoff`` and return the holdout examples with their ``predicted_temp``."""
    examples = with_features(
        stage(temperature_examples(readings), "heat-examples"), _FEATURES
    )
    is_training = f"ts < {time_literal(cutoff)}"
    training = derive(
        examples.where(is_training), label="DOUBLE(actual_temp) - temp_max"
    )
    if training.isEmpty():
        scored = derive(training, prediction="DOUBLE(NULL)")
    else:
        scored = fit_least_squares(training).transform(
            examples.where(f"NOT {is_training}")
        )
    return scored.selectExpr(
        "vehicle_id",
        "ts",
        "temp_max",
        "actual_temp",
        "temp_max + prediction AS predicted_temp",
    )
