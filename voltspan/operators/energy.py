"""Per-session ampere-hour throughput, regenerative braking pulses and pack capacity estimates."""

from pyspark.sql import DataFrame

from voltspan.functions.battery import CHARGE, DISCHARGE, direction, soc_in_range
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.times import HOUR_S
from voltspan.operators.quantiles import median_expr, build_ranked_histogram
from voltspan.operators.readings import filter_usable_readings
from voltspan.operators.runs import assign_sessions, sign_runs
from voltspan.operators.sessions import BATCH_RULE
from voltspan.operators.timeline import Timeline

# SOC is reported in steps of up to one point, so smaller gains give noisy capacity estimates.
MIN_SOC_GAIN = 20


def compute_session_flows(
    readings: Timeline, bound: int = BATCH_RULE.bound
) -> DataFrame:
    """Aggregate ampere-hours in and out and negative-current run statistics, one row per session.

    A session includes the readings from its start up to, but excluding, the next start. Within a
    discharge, each negative run is a regenerative braking pulse.
    """
    inflow_filter = f"FILTER (WHERE sign = {CHARGE})"
    outflow_filter = f"FILTER (WHERE sign = {DISCHARGE})"
    return (
        assign_sessions(sign_runs(readings), bound)
        .groupBy("vehicle_id", "session_no", "session_type")
        .agg(
            *aliased_columns(
                start_ts="min(anchor_ts)",
                start_soc="min_by(anchor_soc, run_no)",
                end_soc="max_by(until_soc, run_no)",
                reading_count="sum(run_length)",
                covered_s="sum(held_s)",
                ah_in=f"coalesce(sum(amp_seconds) {inflow_filter}, 0) / {HOUR_S}",
                ah_out=f"coalesce(sum(amp_seconds) {outflow_filter}, 0) / {HOUR_S}",
                pulses=f"count(*) {inflow_filter}",
                pulse_readings=f"coalesce(sum(run_length) {inflow_filter}, 0)",
                longest_pulse=f"coalesce(max(run_length) {inflow_filter}, 0)",
                strongest_a=f"min(lowest_a) {inflow_filter}",
            )
        )
    )


def estimate_capacity_per_charge(
    flows: DataFrame, min_gain: float = MIN_SOC_GAIN
) -> DataFrame:
    """Estimate capacity from each charge gaining at least ``min_gain``, scaling its Ah to 100 SOC points."""
    charges = flows.where(
        f"session_type = 'charge' AND {soc_in_range('start_soc', 'end_soc')} "
        f"AND end_soc - start_soc >= {min_gain}"
    )
    return derive(charges, estimate_ah="100 / (end_soc - start_soc) * ah_in")


def estimate_pack_capacity(
    flows: DataFrame, min_gain: float = MIN_SOC_GAIN
) -> DataFrame:
    """Estimate each pack's capacity as the median over its charges, which is robust to dropouts and bad SOCs."""
    return (
        build_ranked_histogram(
            estimate_capacity_per_charge(flows, min_gain), ["vehicle_id"], "estimate_ah"
        )
        .groupBy("vehicle_id")
        .agg(
            *aliased_columns(
                charges="sum(copies)", capacity_ah=median_expr("estimate_ah")
            )
        )
    )


def approx_current_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate the p50, p95 and p99 absolute current per vehicle and direction using mergeable sketches.

    Each quantile is an observed value, with a relative rank error of at most about ``1 / accuracy``.
    """
    quantiles = f"percentile_approx(abs(current_a), array(0.5, 0.95, 0.99), {accuracy})"
    return (
        filter_usable_readings(readings)
        .groupBy("vehicle_id", *aliased_columns(sign=direction()))
        .agg(
            *aliased_columns(
                reading_count="count(*)",
                p50_a=f"{quantiles}[0]",
                p95_a=f"{quantiles}[1]",
                p99_a=f"{quantiles}[2]",
            )
        )
    )
