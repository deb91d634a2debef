"""Streaming aggregates that remain exact regardless of how late data arrives.

A watermark would drop late rows, and Spark's state would grow unbounded without one. State is
therefore persisted in tables, and each micro-batch writes only its changes.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltspan.functions.battery import SAMPLE_INTERVAL_S, percent
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.times import HOUR_S, date_of, seconds_between
from voltspan.operators.completeness import count_hourly_readings
from voltspan.operators.session_log import filter_valid_writes
from voltspan.sinks.keyed import SUM, KeyedTable, BatchContext
from voltspan.streaming.runner import TRIGGER_INTERVAL_S, for_each_batch
from voltspan.workspace import stage

# Decimals cancel exactly when a session is rewritten. Outlier SOC changes at or above this limit
# could overflow the decimal type, so they are stored as doubles.
_MAX_EXACT_SOC = 1e9
_MEASURES_SCHEMA = (
    "sessions BIGINT, total_s BIGINT, exact_soc DECIMAL(38, 18), outsized_soc DOUBLE"
)


class HourlyCompleteness(KeyedTable):
    """Reading counts per vehicle and clock hour. Each write increments the stored count."""

    kind = "hourly_completeness"
    schema = "vehicle_id STRING, hour_start TIMESTAMP_NTZ, actual BIGINT"
    keys = ("vehicle_id", "hour_start")
    rules = {"actual": SUM}
    day = date_of("hour_start")

    def read(
        self, days: Iterable[date] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the counts with ``pct``, the percentage of expected hourly readings received."""
        return derive(
            super().read(days, only), pct=percent("actual", HOUR_S // SAMPLE_INTERVAL_S)
        )


class DailyTotals(KeyedTable):
    """Fleet-wide session count, duration and SOC change per day and session type. Each write adds a delta."""

    kind = "daily_totals"
    schema = f"start_date DATE, session_type STRING, {_MEASURES_SCHEMA}"
    keys = ("start_date", "session_type")
    rules = dict.fromkeys(("sessions", "total_s", "exact_soc", "outsized_soc"), SUM)

    def read(self) -> DataFrame:
        soc_cols = aliased_columns(soc_moved="DOUBLE(exact_soc) + outsized_soc")
        return (
            super()
            .read()
            .where("sessions > 0")
            .select(*self.keys, "sessions", "total_s", *soc_cols)
        )


class SessionContributions(KeyedTable):
    """The contribution of each session's latest version to the daily totals."""

    kind = "contributions"
    schema = f"""vehicle_id STRING, start_ts TIMESTAMP_NTZ, put_id BIGINT, start_date DATE,
        session_type STRING, {_MEASURES_SCHEMA}"""
    keys = ("vehicle_id", "start_ts")
    day = "start_date"


def start_hourly_completeness(
    readings: DataFrame,
    checkpoint: str,
    target: HourlyCompleteness,
    trigger_s: int | None = TRIGGER_INTERVAL_S,
) -> StreamingQuery:
    """Start a query that adds each micro-batch's readings to the hourly counts."""

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        target.write(count_hourly_readings(batch_df), context.write_id)

    return for_each_batch(readings, process_batch, checkpoint, trigger_s)


def start_daily_totals(
    writes: DataFrame,
    checkpoint: str,
    target: DailyTotals,
    trigger_s: int | None = TRIGGER_INTERVAL_S,
) -> StreamingQuery:
    """Start a query that maintains daily totals from a stream of session upserts.

    Each micro-batch looks up its sessions in their date partitions and adds the delta (new minus old).
    """
    contributions = SessionContributions(
        writes.sparkSession, f"{checkpoint}/contributions"
    )
    keys = list(contributions.keys)

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        latest_df = batch_df.groupBy(*keys).agg(
            *aliased_columns(
                write=f"max_by(struct({', '.join(batch_df.columns)}), put_id)"
            )
        )
        new_df = stage(latest_df.select("write.*"), "contributions")
        # Safe to collect to the driver: the list is bounded by the number of distinct dates.
        days = new_df.agg(F.collect_set("start_date")).first()[0]
        old_df = contributions.read(days, only=new_df.select(*keys))
        joined_df = new_df.selectExpr(*keys, "struct(*) AS new").join(
            old_df.selectExpr(*keys, "struct(*) AS old"), keys, "left"
        )
        changes_df = joined_df.where("old IS NULL OR new.put_id > old.put_id")
        signed_df = changes_df.selectExpr("1 AS sign", "new.*").unionByName(
            changes_df.selectExpr("-1 AS sign", "old.*")
        )
        delta_exprs = {
            name: f"sum(IF(sign > 0, {name}, -{name}))" for name in target.rules
        }
        target.write(
            signed_df.dropna(subset="put_id")
            .groupBy(*target.keys)
            .agg(*aliased_columns(**delta_exprs)),
            context.write_id,
        )
        contributions.write(new_df, context.write_id, version="put_id")

    soc_change = "abs(end_soc - start_soc)"
    contribution_cols = aliased_columns(
        start_date=date_of("start_ts"),
        sessions="1L",
        total_s=seconds_between("start_ts", "end_ts"),
        exact_soc=f"CAST(IF({soc_change} < {_MAX_EXACT_SOC}, {soc_change}, 0) AS DECIMAL(38, 18))",
        outsized_soc=f"IF({soc_change} < {_MAX_EXACT_SOC}, 0, {soc_change})",
    )
    measures_df = filter_valid_writes(writes).select(
        *keys, "put_id", "session_type", *contribution_cols
    )
    return for_each_batch(measures_df, process_batch, checkpoint, trigger_s)
