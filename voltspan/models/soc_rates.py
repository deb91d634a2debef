"""Predict charge duration and trip SOC consumption from a rate in SOC points per hour.

A vehicle's recent history is the best predictor. Rates are multimodal (fast and slow chargers,
trips with and without stops), so the mean is unrepresentative and all estimates use the median.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from voltspan.functions.battery import soc_band
from voltspan.functions.columns import clamp, derive, aliased_columns
from voltspan.functions.scans import last_non_null
from voltspan.functions.times import HOUR_S, time_literal
from voltspan.operators.timeline import Timeline
from voltspan.operators.wear import HAS_PLAUSIBLE_SOCS
from voltspan.workspace import stage

MIN_EXAMPLE_S = 60

# Window size, in sessions, of a vehicle's rolling median rate. Does not limit the number of examples.
RECENT_SESSIONS = 15

_MIN_CHARGE_RATE = 0.1
_TRIP_BAND_S = 900


@dataclass(frozen=True)
class RateModel:
    """Fleet median rates and correction factors for a vehicle's ``usual_rate``, keyed by session ``band``.

    The ``None`` entries aggregate all bands and are the fallback for bands not seen in training.
    """

    fleet_rates: dict[int | None, float]
    factors: dict[int | None, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> RateModel | None:
        """Fit on ``band``, ``rate`` and ``usual_rate``; return ``None`` if there are no examples.

        Rounding limits the cardinality that the exact median has to track.
        """
        ratio = (
            f"IF(usual_rate > 0, round({clamp('rate / usual_rate', 0, 10)}, 3), NULL)"
        )
        medians = aliased_columns(
            fleet_rate="median(round(rate, 1))", factor=f"coalesce(median({ratio}), 1)"
        )
        bands = examples.rollup("band").agg(*medians).collect()
        if not bands:
            return None
        return cls(
            {b.band: b.fleet_rate for b in bands}, {b.band: b.factor for b in bands}
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``expected_rate``, falling back to the fleet rate for vehicles without history."""
        vehicle_rate = f"usual_rate * {_band_lookup_expr(self.factors)}"
        return derive(
            examples,
            expected_rate=f"coalesce({vehicle_rate}, {_band_lookup_expr(self.fleet_rates)})",
        )


def _band_lookup_expr(values: dict[int | None, float]) -> str:
    cases = " ".join(
        f"WHEN {band} THEN {v}D" for band, v in values.items() if band is not None
    )
    return f"CASE band {cases} ELSE {values[None]}D END"


def with_rolling_median_rate(
    examples: DataFrame, window_size: int = RECENT_SESSIONS
) -> DataFrame:
    """Add the median ``rate`` of the vehicle's last ``window_size`` examples that ended before this one began."""
    outcomes = examples.selectExpr("vehicle_id", "end_ts AS ts", "start_ts", "rate")
    rate_history = Timeline.of(outcomes, ("ts", "start_ts")).recent(
        "rates", "rate", window_size
    )
    end_events = rate_history.rows.selectExpr(
        "vehicle_id",
        "ts",
        "start_ts",
        "true AS is_outcome",
        "sort_array(rates)[size(rates) DIV 2] AS usual_rate",
    )
    start_events = derive(examples, ts="start_ts", is_outcome="false")
    events = start_events.unionByName(end_events, allowMissingColumns=True)
    filled = Timeline.of(events, ("ts", "is_outcome", "start_ts")).scan(
        usual_rate=last_non_null("usual_rate")
    )
    return filled.rows.where("NOT is_outcome").select(*examples.columns, "usual_rate")


def _predict_holdout_rates(
    sessions: DataFrame, soc_change: str, band: str, cutoff: date, window_size: int
) -> DataFrame:
    """Train on sessions before ``cutoff`` and return the holdout sessions with their ``expected_rate``."""
    eligible = sessions.where(f"length_s >= {MIN_EXAMPLE_S} AND {HAS_PLAUSIBLE_SOCS}")
    with_rates = derive(
        eligible.drop("temp_max", "temp_min"),
        rate=f"({soc_change}) * {HOUR_S} / length_s",
        band=band,
    )
    examples = stage(
        with_rolling_median_rate(stage(with_rates, "rates"), window_size),
        "rate-examples",
    )
    is_training = f"start_ts < {time_literal(cutoff)}"
    model = RateModel.fit(examples.where(is_training))
    if model is None:
        return derive(examples.where("false"), expected_rate="DOUBLE(NULL)")
    return model.predict(examples.where(f"NOT {is_training}"))


def predict_charge_durations(
    sessions: DataFrame, cutoff: date, window_size: int = RECENT_SESSIONS
) -> DataFrame:
    """Return the actual and predicted seconds of each charge from ``cutoff`` on, given its target SOC.

    Charging slows at high SOC, so the model is corrected per target SOC band.
    """
    charges = sessions.where("session_type = 'charge' AND start_soc < end_soc")
    rate = f"greatest(expected_rate, {_MIN_CHARGE_RATE})"
    return _predict_holdout_rates(
        charges, "end_soc - start_soc", soc_band("end_soc"), cutoff, window_size
    ).select(
        "vehicle_id",
        "start_ts",
        *aliased_columns(
            actual_s="length_s",
            predicted_s=f"(end_soc - start_soc) * {HOUR_S} / {rate}",
        ),
    )


def predict_trip_soc_use(
    sessions: DataFrame, cutoff: date, window_size: int = RECENT_SESSIONS
) -> DataFrame:
    """Return the actual and predicted SOC use of each trip from ``cutoff`` on, given its duration.

    Long trips tend to include stops, so the model is corrected per duration band.
    """
    trips = sessions.where("session_type = 'discharge'")
    band = f"INT(2 * log2(1 + length_s / {_TRIP_BAND_S}))"
    predicted_use = clamp(f"expected_rate * length_s / {HOUR_S}", 0, "start_soc")
    return _predict_holdout_rates(
        trips, "start_soc - end_soc", band, cutoff, window_size
    ).select(
        "vehicle_id",
        "start_ts",
        *aliased_columns(actual_use="start_soc - end_soc", predicted_use=predicted_use),
    )
