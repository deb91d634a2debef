"""Forecast battery pack replacement dates from capacity fade.

A wear model estimates a prior fade rate from cycle depth and temperature, and is calibrated against
the whole fleet. The prior is combined with each pack's measured trends by precision weighting, so it
dominates with a few days of data but is outweighed by months of measurements. Rated capacities are
unknown, so state of health is relative to the capacity on the day a pack was first seen.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.times import DAY_S, date_of, epoch_seconds
from voltspan.operators.energy import (
    estimate_capacity_per_charge,
    estimate_pack_capacity,
    compute_session_flows,
)
from voltspan.operators.thermal import soc_temperature_exposure
from voltspan.operators.timeline import Timeline
from voltspan.operators.wear import IS_DRAINING_TRIP
from voltspan.workspace import stage

_DAYS_PER_YEAR = 365.25
_MIN_TREND_POINTS = 5
_MIN_TRIP_S = 600

# Replacement dates beyond this forecast horizon are null.
_HORIZON_DAYS = 36_525

# A longer gap between a vehicle's sessions is treated as a clock reset.
_MAX_INACTIVE_DAYS = 730

# Packs do not regain capacity, so the fade rate is floored at this fraction of the expected rate.
_MIN_MODELED_FADE_RATIO = 0.25

# Minimum error per point. SOC resolution is coarse, so a few points can fit a line closely by chance.
_MIN_POINT_ERROR = 0.02

# Approximate relative drift in drain rate per year from seasons and driving habits; more trips do not reduce it.
_DRAIN_DRIFT_PER_YEAR = 0.05


@dataclass(frozen=True)
class WearModel:
    """Lithium-ion aging parameters. Replace the heuristic defaults with the cell manufacturer's figures.

    A pack needs replacing when its relative capacity falls to ``end_of_life``. At ``rated_temperature``
    that takes ``rated_cycles`` full cycles or ``shelf_years`` of calendar aging. Cycle wear scales with
    depth raised to ``depth_exponent``, and all wear doubles every ``doubling_degrees``.
    ``relative_error`` is the relative uncertainty of the modeled fade rate.
    """

    end_of_life: float = 0.8
    rated_cycles: float = 2_000
    shelf_years: float = 15
    depth_exponent: float = 1.3
    rated_temperature: float = 25
    doubling_degrees: float = 15
    relative_error: float = 1.0


def _compute_usage(
    flows: DataFrame, sessions: DataFrame, wear_model: WearModel
) -> DataFrame:
    """Compute each pack's age in calendar days and its depth-weighted cycles per calendar day.

    The rate excludes only whole weeks with no sessions.
    """
    columns = ("vehicle_id", "session_type", "start_ts", "start_soc", "end_soc")
    all_sessions = flows.select(*columns).union(sessions.select(*columns))
    weekly_usage = (
        derive(
            all_sessions,
            day=date_of("start_ts"),
            depth=f"IF({IS_DRAINING_TRIP}, start_soc - end_soc, NULL)",
        )
        .groupBy("vehicle_id", *aliased_columns(week="trunc(day, 'WEEK')"))
        .agg(
            *aliased_columns(
                first_day="min(day)",
                last_day="max(day)",
                sessions="count(*)",
                drains="count(depth)",
                depth="sum(depth)",
                cycles=f"sum(pow(depth / 100, {wear_model.depth_exponent}))",
            )
        )
    )
    week_window = "OVER (PARTITION BY vehicle_id ORDER BY week)"
    with_gap_flags = derive(
        weekly_usage,
        after_break=f"datediff(week, lag(week) {week_window}) > {_MAX_INACTIVE_DAYS}",
    )
    days_in_use = (
        "7 * count(*) - weekday(min(first_day)) - (6 - weekday(max(last_day)))"
    )
    usage = f"""struct(
        max(last_day) AS as_of,
        datediff(max(last_day), min(first_day)) + 1L AS days_seen,
        try_divide(sum(depth), sum(drains)) AS mean_depth,
        coalesce(sum(cycles), 0) / ({days_in_use}) AS cycles_per_day)"""
    return (
        derive(with_gap_flags, era=f"count_if(after_break) {week_window}")
        .groupBy("vehicle_id", "era")
        .agg(*aliased_columns(sessions="sum(sessions)", usage=usage))
        .groupBy("vehicle_id")
        .agg(*aliased_columns(usage="max_by(usage, struct(sessions, era))"))
        .select("vehicle_id", "usage.*")
    )


def _compute_thermal_aging(readings: Timeline, wear_model: WearModel) -> DataFrame:
    """Compute each pack's time-weighted aging factor relative to the rated temperature."""
    factor = f"pow(2, (temp_band + 2 - {wear_model.rated_temperature}) / {wear_model.doubling_degrees})"
    exposure = soc_temperature_exposure(readings).groupBy("vehicle_id")
    return exposure.agg(
        *aliased_columns(heat_factor=f"try_divide(sum({factor} * held_s), sum(held_s))")
    )


def _fit_fade_trends(flows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Estimate daily fade and its precision by regressing charge capacities and trip drain rates on time."""
    charges = estimate_capacity_per_charge(flows).selectExpr(
        "vehicle_id", "start_ts", "ln(estimate_ah) AS level", "0D AS drift"
    )
    trips = sessions.where(
        f"{IS_DRAINING_TRIP} AND length_s >= {_MIN_TRIP_S}"
    ).selectExpr(
        "vehicle_id",
        "start_ts",
        "ln(length_s / (start_soc - end_soc)) AS level",
        f"{_DRAIN_DRIFT_PER_YEAR / _DAYS_PER_YEAR}D AS drift",
    )
    regr_args = f"(level, {epoch_seconds('start_ts')} / {DAY_S})"
    residual_ss = f"(regr_syy{regr_args} - regr_slope{regr_args} * regr_sxy{regr_args})"
    fits = (
        charges.union(trips)
        .groupBy("vehicle_id", "drift")
        .agg(
            *aliased_columns(
                points="count(level)",
                fade=f"-regr_slope{regr_args}",
                spread=f"regr_sxx{regr_args}",
                scatter=residual_ss,
            )
        )
        .where(f"points >= {_MIN_TREND_POINTS} AND spread > 0")
    )
    variance = f"greatest(scatter / (points - 2), {_MIN_POINT_ERROR**2}) / spread + drift * drift"
    return (
        derive(fits, precision=f"1 / ({variance})")
        .groupBy("vehicle_id")
        .agg(
            *aliased_columns(
                measured="sum(fade * precision) / sum(precision)",
                precision="sum(precision)",
            )
        )
    )


def _estimate_fleet_factor(packs: DataFrame, wear_model: WearModel) -> float:
    """Estimate the fleet-wide ratio of measured to modeled fade.

    Pooling the noisy per-pack trends gives a precise estimate. The factor is 1 if there are no trends.
    """
    weight = f"1 / (1 / precision + pow({wear_model.relative_error} * modelled, 2))"
    prior_weight = wear_model.relative_error**-2
    weighted_sum_xy, weighted_sum_xx = packs.selectExpr(
        f"coalesce(sum({weight} * modelled * measured), 0)",
        f"coalesce(sum({weight} * modelled * modelled), 0)",
    ).first()
    return max(
        (prior_weight + weighted_sum_xy) / (prior_weight + weighted_sum_xx),
        _MIN_MODELED_FADE_RATIO,
    )


def forecast_pack_life(
    readings: Timeline, sessions: DataFrame, wear_model: WearModel = WearModel()
) -> DataFrame:
    """Return wear metrics, fade rates and pack replacement dates, one row per vehicle with a session.

    ``sessions`` should cover earlier dates than ``readings``. ``earliest_replace_date`` assumes a
    fade rate one standard error higher. Fade rates are in percent of capacity per year. Dates over a
    century away are null.
    """
    flows = stage(compute_session_flows(readings), "flows")
    sessions = stage(sessions, "sessions")
    pack_metrics = reduce(
        lambda acc, df: acc.join(df, "vehicle_id", "left"),
        (
            estimate_pack_capacity(flows),
            _compute_thermal_aging(readings, wear_model),
            _fit_fade_trends(flows, sessions),
        ),
        _compute_usage(flows, sessions, wear_model),
    )
    max_capacity_loss = f"{1 - wear_model.end_of_life}D"
    life_used_per_day = f"1 / {wear_model.shelf_years * _DAYS_PER_YEAR}D + cycles_per_day / {wear_model.rated_cycles}"
    modeled_fade = (
        f"{max_capacity_loss} * ({life_used_per_day}) * coalesce(heat_factor, 1)"
    )
    packs = stage(derive(pack_metrics, modelled=modeled_fade), "pack-wear")

    prior_fade = f"({_estimate_fleet_factor(packs, wear_model)}D * modelled)"
    prior_precision = f"pow({wear_model.relative_error} * {prior_fade}, -2)"
    total_precision = f"({prior_precision} + coalesce(precision, 0))"
    posterior_fade = f"({prior_fade} * {prior_precision} + coalesce(measured * precision, 0)) / {total_precision}"
    forecast = derive(
        packs,
        fade=f"greatest({posterior_fade}, {_MIN_MODELED_FADE_RATIO} * {prior_fade})",
        fade_error=f"pow({total_precision}, -0.5)",
    )

    def replacement_date_expr(fade: str) -> str:
        days_left = f"greatest({max_capacity_loss} / ({fade}) - days_seen, 0)"
        return f"IF({days_left} <= {_HORIZON_DAYS}, date_add(as_of, INT({days_left})), NULL)"

    return forecast.select(
        "vehicle_id",
        "as_of",
        "days_seen",
        "capacity_ah",
        "cycles_per_day",
        "mean_depth",
        "heat_factor",
        *aliased_columns(
            modelled_fade=f"modelled * {100 * _DAYS_PER_YEAR}",
            measured_fade=f"measured * {100 * _DAYS_PER_YEAR}",
            forecast_fade=f"fade * {100 * _DAYS_PER_YEAR}",
            health_pct="greatest(100 * (1 - fade * days_seen), 0)",
            earliest_replace_date=replacement_date_expr("fade + fade_error"),
            replace_date=replacement_date_expr("fade"),
        ),
    )
