"""Shift charging into vehicles' idle time to flatten the fleet's hourly load.

The sum of squared loads is minimized by the Frank-Wolfe method. Each iteration uses the current loads
as prices and allocates every charge to its cheapest hours; the plan is the best convex combination of
the allocations so far. An iteration needs only prices and returns only loads, one value per calendar
hour, so charges are never shuffled. It also yields a lower bound, and the solver stops once the plan
is within tolerance of that bound.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltspan.functions.columns import aliased_columns
from voltspan.functions.scans import lead_value
from voltspan.functions.times import EPOCH, HOUR_S, add_seconds, epoch_seconds
from voltspan.operators.timeline import Timeline
from voltspan.workspace import stage

MAX_DELAY_S = 12 * HOUR_S

_MAX_WEIGHT_ITERATIONS = 2_000


def plan_charging(
    sessions: Timeline, max_delay_s: int = MAX_DELAY_S, tolerance: float = 0.009
) -> DataFrame:
    """Return the available, actual and planned seconds for each charge and hour of its window.

    A charge may pause, and may continue until the vehicle's next session but at most ``max_delay_s`` past
    its recorded end. The sum of squared loads is within a relative ``tolerance`` of the optimum.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    start, end, next_start = map(epoch_seconds, ("start_ts", "end_ts", "next_start"))
    charges = sessions.scan(next_start=lead_value("start_ts")).rows
    charges = charges.where("session_type = 'charge' AND end_ts > start_ts")
    time_columns = aliased_columns(
        start=start,
        end=end,
        deadline=f"least(greatest({end}, {next_start}), {end} + {max_delay_s})",
    )
    charges = stage(charges.select("vehicle_id", *time_columns), "charges")
    hours, price_history, weights = _optimize_schedule(charges, tolerance)

    def build_schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _HourlySlots(batch, hours)
            planned = sum(
                weight * slots.fill(prices)
                for prices, weight in zip(price_history, weights)
                if weight
            )
            seconds = {"window_s": slots.room, "actual_s": slots.seconds_until("end")}
            seconds["planned_s"] = np.minimum(planned, slots.room)
            charge_keys = {
                name: batch[name].take(slots.charge) for name in ("vehicle_id", "start")
            }
            yield pa.record_batch({**charge_keys, "hour": slots.hour, **seconds})

    schema = "vehicle_id STRING, start BIGINT, hour BIGINT, window_s BIGINT, actual_s BIGINT, planned_s DOUBLE"
    time_columns = aliased_columns(
        start_ts=add_seconds(EPOCH, "start"),
        hour_start=add_seconds(EPOCH, f"hour * {HOUR_S}"),
    )
    return charges.mapInArrow(build_schedule, schema).select(
        "vehicle_id", *time_columns, "window_s", "actual_s", "planned_s"
    )


class _HourlySlots:
    """Hourly slots covering the charging windows in a batch, ordered by charge."""

    def __init__(self, batch: pa.RecordBatch, hours: np.ndarray) -> None:
        self._times = {
            name: batch[name].to_numpy() for name in ("start", "end", "deadline")
        }
        first_hour = self._times["start"] // HOUR_S
        slot_counts = (self._times["deadline"] - 1) // HOUR_S - first_hour + 1
        self.charge = np.repeat(np.arange(len(first_hour)), slot_counts)
        self._first_slot = (np.cumsum(slot_counts) - slot_counts)[self.charge]
        self.hour = (
            first_hour[self.charge] + np.arange(len(self.charge)) - self._first_slot
        )
        self.hour_no = np.searchsorted(hours, self.hour)
        self.room = self.seconds_until("deadline")

    def seconds_until(self, end_column: str) -> np.ndarray:
        slot_start = np.maximum(self._times["start"][self.charge], self.hour * HOUR_S)
        return np.maximum(
            np.minimum(self._times[end_column][self.charge], (self.hour + 1) * HOUR_S)
            - slot_start,
            0,
        )

    def fill(self, prices: np.ndarray) -> np.ndarray:
        """Greedily allocate each charge to its cheapest hours and return the seconds per slot."""
        order = np.lexsort((prices[self.hour_no], self.charge))
        capacity_s = self.room[order]
        offset_s = np.cumsum(capacity_s) - capacity_s
        required_s = (self._times["end"] - self._times["start"])[self.charge]
        seconds = np.empty(len(order))
        seconds[order] = np.clip(
            required_s - (offset_s - offset_s[self._first_slot]), 0, capacity_s
        )
        return seconds


def _optimize_schedule(
    charges: DataFrame, tolerance: float
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Run Frank-Wolfe and return the hours covered, plus each iteration's prices and allocation weight."""
    window_hours = charges.selectExpr(
        f"explode(sequence(floor(start / {HOUR_S}), floor((deadline - 1) / {HOUR_S})))"
    )
    hours = np.sort(window_hours.distinct().toArrow().column(0).to_numpy())
    if not len(hours):
        return hours, [], np.empty(0)
    price_history = [np.zeros(len(hours))]
    weights = np.ones(1)
    allocations = _compute_hourly_loads(charges, hours, price_history[0])[None]
    while True:
        load = weights @ allocations
        min_cost_load = _compute_hourly_loads(charges, hours, load)
        # No plan costs less at these prices, so Cauchy-Schwarz gives a lower bound on the sum of squared loads.
        if load @ load <= (1 + tolerance) * (load @ min_cost_load) ** 2 / (load @ load):
            return hours, price_history, weights
        price_history.append(load)
        allocations = np.vstack((allocations, min_cost_load))
        weights = _optimize_weights(allocations @ allocations.T, np.append(weights, 0))


def _compute_hourly_loads(
    charges: DataFrame, hours: np.ndarray, prices: np.ndarray
) -> np.ndarray:
    def sum_partition_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        load = np.zeros(len(hours))
        for batch in batches:
            slots = _HourlySlots(batch, hours)
            load += np.bincount(slots.hour_no, slots.fill(prices), len(hours))
        yield pa.record_batch({"hour_no": np.flatnonzero(load), "load": load[load > 0]})

    partial_loads = charges.drop("vehicle_id").mapInArrow(
        sum_partition_loads, "hour_no BIGINT, load DOUBLE"
    )
    hour_no, load = partial_loads.groupBy("hour_no").sum("load").toArrow().columns
    return np.bincount(hour_no.to_numpy(), load.to_numpy(), len(hours))


def _optimize_weights(gram_matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Reduce ``weights @ gram_matrix @ weights`` by shifting weight from the worst active allocation to the best."""
    for _ in range(_MAX_WEIGHT_ITERATIONS):
        gradient = gram_matrix @ weights
        best = gradient.argmin()
        worst = np.where(weights > 0, gradient, -np.inf).argmax()
        curvature = (
            gram_matrix[best, best]
            - 2 * gram_matrix[best, worst]
            + gram_matrix[worst, worst]
        )
        if curvature <= 0:
            break
        step_size = min((gradient[worst] - gradient[best]) / curvature, weights[worst])
        weights[best] += step_size
        weights[worst] -= step_size
    return weights
