"""Detect battery packs that are anomalous relative to the fleet and identify the deviating signal.

Aggressive driving heats any pack, so raw values would only rank driving styles. Instead, regression
models the fleet's normal response to load, and each pack is scored on its residuals.
"""

from pyspark.sql import DataFrame

from voltspan.functions.battery import (
    SAMPLE_INTERVAL_S,
    is_valid_current,
    is_valid_temperature,
    soc_in_range,
)
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.times import HOUR_S, floor_time, seconds_between
from voltspan.models.features import (
    fit_least_squares,
    time_of_day_features,
    with_features,
)
from voltspan.workspace import stage

WINDOW_S = 600
MIN_SPAN_S = 300

# The conventional outlier threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
INSPECTION_Z_THRESHOLD = 3.5

# Smooth averages with a prior of this many normal windows so that a short history cannot look extreme.
_PRIOR_WINDOWS = 5
_PRIOR_READINGS = _PRIOR_WINDOWS * WINDOW_S // SAMPLE_INTERVAL_S

_HAS_VALID_SENSOR_VALUES = (
    f"({is_valid_current()} AND {soc_in_range('soc')} AND {is_valid_temperature('temp_max')} "
    f"AND {is_valid_temperature('temp_min')} AND temp_min <= temp_max) IS TRUE"
)

# Maps each per-window response variable to the features that predict it in a healthy pack.
_FEATURES_BY_RESPONSE = {
    "heating": ("heat_load", "temperature", *time_of_day_features("window_start")),
    "spread": ("heat_load", "temperature"),
    "soc_swing": ("abs(net_current)",),
}
SIGNALS = (*_FEATURES_BY_RESPONSE, "sensor_faults")

# Differences below these scales are negligible. The units are degrees per hour, degrees, SOC points per
# hour and log2 of the faulty percentage. The log scale keeps a failed sensor from dominating other signals.
_MIN_SCALES = {"heating": 0.2, "spread": 0.1, "soc_swing": 0.5, "sensor_faults": 1.0}


def _aggregate_windows(readings: DataFrame) -> DataFrame:
    """Aggregate load and response metrics from valid readings per vehicle and ten-minute window."""
    valid_filter = "FILTER (WHERE is_sound)"
    span_s = seconds_between(f"min(ts) {valid_filter}", f"max(ts) {valid_filter}")

    def hourly_change(column: str) -> str:
        first, last = (
            f"{agg}_by({column}, struct(ts, seq)) {valid_filter}"
            for agg in ("min", "max")
        )
        return f"try_divide(({last} - {first}) * {HOUR_S}, {span_s})"

    return (
        derive(
            readings.where("vehicle_id IS NOT NULL AND ts IS NOT NULL"),
            is_sound=_HAS_VALID_SENSOR_VALUES,
        )
        .groupBy(
            "vehicle_id", *aliased_columns(window_start=floor_time("ts", WINDOW_S))
        )
        .agg(
            *aliased_columns(
                is_measured=f"({span_s} >= {MIN_SPAN_S}) IS TRUE",
                readings="count(*)",
                faulty_readings="count_if(NOT is_sound)",
                heat_load=f"avg(current_a * current_a) {valid_filter}",
                net_current=f"avg(current_a) {valid_filter}",
                temperature=f"avg(temp_min) {valid_filter}",
                spread=f"avg(DOUBLE(temp_max) - temp_min) {valid_filter}",
                heating=hourly_change("temp_max"),
                soc_swing=f"abs({hourly_change('soc')})",
            )
        )
    )


def _with_residuals(windows: DataFrame) -> DataFrame:
    """Replace each response variable with its residual from a fleet-wide regression."""
    if windows.isEmpty():
        return windows
    residuals = windows
    for response, features in _FEATURES_BY_RESPONSE.items():
        model = fit_least_squares(
            derive(with_features(windows, features), label=response)
        )
        predictions = model.transform(with_features(residuals, features))
        residuals = derive(
            predictions, **{response: f"{response} - prediction"}
        ).select(windows.columns)
    return residuals


def _with_z_scores(packs: DataFrame) -> DataFrame:
    """Add ``<signal>_z`` columns using the median and IQR, which are robust to outliers from faulty packs."""
    quartile_exprs = {
        name: f"percentile_approx({name}, array(0.25, 0.5, 0.75))" for name in SIGNALS
    }
    quartiles = packs.agg(*aliased_columns(**quartile_exprs)).first()
    z_score_exprs = {}
    for name in SIGNALS:
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / 1.349, _MIN_SCALES[name])
        z_score_exprs[f"{name}_z"] = f"({name} - {median}D) / {scale}D"
    return derive(packs, **z_score_exprs)


def score_pack_faults(
    readings: DataFrame, z_threshold: float = INSPECTION_Z_THRESHOLD
) -> DataFrame:
    """Return one row per vehicle with a robust z-score per signal, null if the signal was never measured.

    High scores indicate: ``heating``, high resistance or poor cooling; ``spread``, uneven cell temperatures;
    ``soc_swing``, low capacity; ``sensor_faults``, missing or invalid values. ``fault_score`` is the
    highest z-score, ``main_signal`` names its signal, and ``inspect`` is true if it reaches ``z_threshold``.
    """
    windows = stage(_aggregate_windows(readings), "pack-windows")
    unmeasured_windows = windows.where("NOT is_measured").drop(*_FEATURES_BY_RESPONSE)
    signal_exprs = {
        name: f"sum({name}) / (count({name}) + {_PRIOR_WINDOWS})"
        for name in _FEATURES_BY_RESPONSE
    }
    signal_exprs["sensor_faults"] = (
        f"log2(1 + 100 * sum(faulty_readings) / (sum(readings) + {_PRIOR_READINGS}))"
    )
    packs = (
        _with_residuals(windows.where("is_measured"))
        .unionByName(unmeasured_windows, allowMissingColumns=True)
        .groupBy("vehicle_id")
        .agg(*aliased_columns(measured_windows="count_if(is_measured)", **signal_exprs))
    )
    score_structs = ", ".join(
        f"struct({name}_z AS score, '{name}' AS signal)" for name in SIGNALS
    )
    return derive(
        _with_z_scores(stage(packs, "pack-signals")), worst=f"greatest({score_structs})"
    ).select(
        "vehicle_id",
        "measured_windows",
        *(f"{name}_z" for name in SIGNALS),
        *aliased_columns(
            fault_score="worst.score",
            main_signal="worst.signal",
            inspect=f"worst.score >= {z_threshold}",
        ),
    )
