"""Backfill stored batch sessions with late-arriving readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.columns import aliased_columns
from voltspan.operators.joins import lookup_join
from voltspan.operators.readings import TIME_ORDER, filter_usable_readings
from voltspan.operators.sessions import (
    BATCH_RULE,
    SessionRule,
    get_all_sessions,
    detect_spans,
)
from voltspan.operators.timeline import Timeline
from voltspan.sinks.keyed import KeyedTable
from voltspan.workspace import stage

_VALUE_COLUMNS = ("session_type", "end_ts", "start_soc", "end_soc")
_VALUE_STRUCT = f"struct({', '.join(_VALUE_COLUMNS)})"


class RepairableSessions(KeyedTable):
    """Batch sessions for one date range, keyed by vehicle and start time. Readings are sorted by ``order``."""

    kind = "repairable_sessions"
    schema = """vehicle_id STRING, start_ts TIMESTAMP_NTZ, session_type STRING,
        end_ts TIMESTAMP_NTZ, start_soc DOUBLE, end_soc DOUBLE"""
    keys = ("vehicle_id", "start_ts")

    def __init__(
        self, spark: SparkSession, path: str, order: Sequence[str] = TIME_ORDER
    ) -> None:
        super().__init__(spark, path)
        self._order = order

    def build(
        self, readings_df: DataFrame, write_id: str, rule: SessionRule = BATCH_RULE
    ) -> None:
        """Detect and store sessions from the readings received so far."""
        self.write(self._detect(readings_df, rule), write_id, order="session_no")

    def repair(
        self,
        readings_df: DataFrame,
        late_df: DataFrame,
        write_id: str,
        rule: SessionRule = BATCH_RULE,
    ) -> DataFrame:
        """Recompute sessions for the vehicles in ``late_df`` from all their readings and return the changes.

        A late reading can change a session's start time and therefore its key, so upserts alone would leave
        orphaned rows. Inserts, updates and deletes are written atomically, and a rerun finds no changes.
        """
        vehicles_df = stage(late_df.select("vehicle_id").distinct(), "late-vehicles")
        affected_df = lookup_join(
            readings_df, vehicles_df, "vehicle_id", self._order, "left_semi"
        )
        changes_df = stage(
            _diff_sessions(
                self.read(only=vehicles_df), self._detect(affected_df, rule)
            ),
            "changes",
        )
        self.write(changes_df.select("*", "new.*"), write_id, delete="new IS NULL")
        value_exprs = {
            f"{side}_{name}": f"{side}.{name}"
            for side in ("old", "new")
            for name in _VALUE_COLUMNS
        }
        change_kind_expr = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        return changes_df.select(
            *self.keys, *aliased_columns(change_kind=change_kind_expr, **value_exprs)
        )

    def _detect(self, readings_df: DataFrame, rule: SessionRule) -> DataFrame:
        return get_all_sessions(
            detect_spans(
                Timeline.of(filter_usable_readings(readings_df), self._order), rule
            )
        )


def _diff_sessions(stored_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return old and new values for each changed key, using the latest recomputed session per key."""
    keys = RepairableSessions.keys
    old_df = stored_df.select(*keys, *aliased_columns(old=_VALUE_STRUCT))
    new_df = recomputed_df.select(
        *keys, "session_no", *aliased_columns(new=_VALUE_STRUCT)
    )
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*aliased_columns(old="max(old)", new="max_by(new, session_no)"))
        .where("NOT old <=> new")
    )
