"""Battery wear and usage risk metrics, computed from the current sessions (see ``session_log``)."""

from pyspark.sql import DataFrame

from voltspan.functions.battery import soc_band, soc_in_range
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import lead_value
from voltspan.functions.times import (
    DAY_S,
    HOUR_S,
    date_of,
    epoch_seconds,
    seconds_between,
)
from voltspan.operators.timeline import Timeline

HAS_PLAUSIBLE_SOCS = soc_in_range("start_soc", "end_soc")
IS_DRAINING_TRIP = (
    f"session_type = 'discharge' AND {HAS_PLAUSIBLE_SOCS} AND start_soc > end_soc"
)

DEEP_DISCHARGE_SOC = 20


def parked_soc_loss(
    sessions: Timeline, min_hours: int = 6, max_hours: int = 72
) -> DataFrame:
    """Compute each vehicle's SOC loss rate while parked between sessions.

    Stops that exceed ``max_hours`` or gain charge are excluded, since they suggest missing sessions.
    """
    session_pairs = sessions.scan(
        next_ts=lead_value("start_ts"), next_soc=lead_value("start_soc")
    ).rows
    stops = derive(
        session_pairs,
        stop_s=seconds_between("end_ts", "next_ts"),
        loss="end_soc - next_soc",
    )
    return (
        stops.where(f"stop_s BETWEEN {min_hours * HOUR_S} AND {max_hours * HOUR_S}")
        .where(f"{soc_in_range('end_soc', 'next_soc')} AND loss >= 0")
        .groupBy("vehicle_id")
        .agg(
            *aliased_columns(
                stops="count(*)",
                parked_s="sum(stop_s)",
                soc_lost="sum(loss)",
                loss_per_day=f"sum(loss) * {DAY_S} / sum(stop_s)",
            )
        )
    )


def equivalent_full_cycles(sessions: DataFrame) -> DataFrame:
    """Compute weekly and cumulative equivalent full discharge cycles per vehicle. Weeks start on Monday."""
    weekly_cycles = (
        sessions.where(IS_DRAINING_TRIP)
        .groupBy(
            "vehicle_id",
            *aliased_columns(week_start=f"trunc({date_of('start_ts')}, 'WEEK')"),
        )
        .agg(
            *aliased_columns(
                cycles="sum(start_soc - end_soc) / 100",
                deep_discharges=f"count_if(end_soc < {DEEP_DISCHARGE_SOC})",
            )
        )
    )
    return derive(
        weekly_cycles,
        cumulative_cycles="sum(cycles) OVER (PARTITION BY vehicle_id ORDER BY week_start)",
    )


def drain_rate_trend(
    sessions: DataFrame, min_trip_s: int = 600, min_trips: int = 10
) -> DataFrame:
    """Compute each vehicle's mean SOC drop per driving hour and the rate's least-squares slope per day."""
    trips = derive(
        sessions.where(f"{IS_DRAINING_TRIP} AND length_s >= {min_trip_s}"),
        rate=f"(start_soc - end_soc) * {HOUR_S} / length_s",
    )
    return (
        trips.groupBy("vehicle_id")
        .agg(
            *aliased_columns(
                trips="count(*)",
                mean_rate="avg(rate)",
                slope_per_day=f"regr_slope(rate, {epoch_seconds('start_ts')}) * {DAY_S}",
            )
        )
        .where(f"trips >= {min_trips}")
    )


def low_soc_risk(sessions: DataFrame, horizon: int = 20) -> DataFrame:
    """Estimate the probability of reaching the lowest SOC band within ``horizon`` sessions, per starting band.

    Each vehicle's sessions define a Markov chain over the ten bands, so its row holds at most 100
    transitions. Probabilities start at 1 for band 0 and are propagated one transition per iteration.
    """
    transition_counts = (
        sessions.where(HAS_PLAUSIBLE_SOCS)
        .groupBy(
            "vehicle_id",
            *aliased_columns(source=soc_band("start_soc"), target=soc_band("end_soc")),
        )
        .count()
    )
    chains = (
        transition_counts.where("source > 0")
        .groupBy("vehicle_id")
        .agg(
            *aliased_columns(
                moves="sort_array(collect_list(struct(source, target, count)))"
            )
        )
    )
    by_band = derive(
        chains,
        exits="transform(sequence(0, 90, 10), band -> filter(moves, m -> m.source = band))",
    )
    with_band_totals = derive(
        by_band, starts="transform(exits, e -> aggregate(e, 0L, (n, m) -> n + m.count))"
    )
    risk_update_expr = """transform(exits, (e, band) -> IF(starts[band] = 0, risks[band],
        aggregate(e, 0D, (sum, m) -> sum + m.count * risks[m.target DIV 10]) / starts[band]))"""
    with_risks = derive(
        with_band_totals,
        risks=f"""aggregate(array_repeat(0, {horizon}), array(1D) || array_repeat(0D, 9),
                            (risks, step) -> {risk_update_expr})""",
    )
    return with_risks.selectExpr(
        "vehicle_id",
        "inline(arrays_zip(sequence(0, 90, 10), starts, risks)) AS (soc_band, sessions, risk)",
    ).where("sessions > 0")
