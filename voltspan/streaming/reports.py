"""Monitoring reports on the streaming job's input, updated in each micro-batch."""

from typing import Protocol

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.times import seconds_between
from voltspan.operators.joins import lookup_join
from voltspan.operators.resume import IS_LATE
from voltspan.sinks.keyed import BatchContext
from voltspan.sinks.tables import AppendOnlyTable

# A line's ``seq`` is its arrival time, so a session's ``closed_seq`` identifies the delivery that closed it.
ARRIVAL_SEQ = "unix_micros(arrived_at)"


class StreamReport(Protocol):
    def record(
        self, readings: DataFrame, closed_sessions: DataFrame, context: BatchContext
    ) -> None:
        """Write report rows for a micro-batch's readings, including late ones, and the sessions they closed."""


class DeliveryReport(AppendOnlyTable):
    """Counts of readings and closed sessions per vehicle and delivery, tagged with the micro-batch ID."""

    kind = "delivery_report"
    schema = """batch_id BIGINT, vehicle_id STRING, arrived_at TIMESTAMP_LTZ, received BIGINT,
        late_rows BIGINT, sessions_closed BIGINT"""

    def record(
        self, readings: DataFrame, closed_sessions: DataFrame, context: BatchContext
    ) -> None:
        reading_counts = derive(
            readings, received="1", late_rows=f"INT({IS_LATE})", sessions_closed="0"
        )
        session_counts = aliased_columns(
            arrived_at="timestamp_micros(closed_seq)",
            received="0",
            late_rows="0",
            sessions_closed="1",
        )
        session_counts = closed_sessions.select("vehicle_id", *session_counts)
        counts = _aggregate_by_delivery(
            session_counts.union(reading_counts.select(session_counts.columns))
        )
        self.append(derive(counts, batch_id=f"{context.number}L"), context.write_id)

    def totals(self) -> DataFrame:
        """Return one row per vehicle and delivery, even if a delivery spanned multiple micro-batches."""
        return _aggregate_by_delivery(self.read())


class LateReadings(AppendOnlyTable):
    """Readings dropped because an earlier delivery for the same vehicle had a later event time."""

    kind = "late_readings"
    schema = """vehicle_id STRING, source_file STRING, arrived_at TIMESTAMP_LTZ, ts TIMESTAMP_NTZ,
        current_a DOUBLE, soc DOUBLE, temp_max INT, temp_min INT, newest_ts TIMESTAMP_NTZ, behind_s BIGINT"""

    def record(
        self, readings: DataFrame, closed_sessions: DataFrame, context: BatchContext
    ) -> None:
        self.append(
            derive(
                readings.where(IS_LATE), behind_s=seconds_between("ts", "newest_ts")
            ),
            context.write_id,
        )

    def with_totals(self) -> DataFrame:
        """Return each late reading with its vehicle's late reading count as ``vehicle_late_rows``."""
        late_readings = self.read()
        totals = late_readings.groupBy("vehicle_id").agg(
            *aliased_columns(vehicle_late_rows="count(*)")
        )
        return lookup_join(
            late_readings, totals, "vehicle_id", spread_by=["source_file", "ts"]
        )


def _aggregate_by_delivery(counts: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"sum({name})" for name in ("received", "late_rows", "sessions_closed")
    }
    return counts.groupBy("vehicle_id", "arrived_at").agg(*aliased_columns(**sum_exprs))
