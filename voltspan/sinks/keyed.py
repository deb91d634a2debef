"""Keyed tables with merge-on-read upserts: rows are versioned, and reads return the latest per key."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from voltspan.functions.columns import derive, aliased_columns
from voltspan.sinks.tables import Table, current_timestamp_version
from voltspan.workspace import stage

# A job compacts its own state table after this many batches have each added a write directory.
STEPS_PER_COMPACTION = 30


class MergeRule(NamedTuple):
    """SQL templates to merge, store and read a column. ``merged`` must be commutative and associative."""

    merged: str
    stored: str = "{column}"
    shown: str = "{column}"


_VERSIONED = "struct(_version, {column} AS value)"

LATEST_NON_NULL = MergeRule(
    "max({column})", f"IF({{column}} IS NULL, NULL, {_VERSIONED})", "{column}.value"
)
EARLIEST = MergeRule("min({column})", _VERSIONED, "{column}.value")
SUM = MergeRule("sum({column})")


class KeyedTable(Table):
    """Base class for tables that are deduplicated by key on read.

    Subclasses declare the ``keys``, and merge ``rules`` for columns that are not last-write-wins.
    The ``day`` partition, if any, must be determined by the keys.
    """

    keys: Sequence[str]
    rules: Mapping[str, MergeRule] = {}

    def write(
        self,
        df: DataFrame,
        write_id: str,
        order: str = "0",
        delete: str = "",
        version: str = "",
    ) -> None:
        """Upsert rows, deleting the keys of those that match the ``delete`` condition.

        Rows are ranked by ``version`` (the write time by default), then by ``order``. If rows supply
        their own version, writes can be applied in any order. Repeating a ``write_id`` is a no-op.
        """
        if delete and self.rules:
            raise ValueError(
                "Keys cannot be deleted from a table whose columns outlive a write"
            )
        self._add(
            self._versioned(
                df,
                version or str(current_timestamp_version()),
                order,
                delete or "false",
            ),
            write_id,
        )

    def read(
        self, days: Iterable[date] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per key, optionally filtered to ``days`` and to the key values in ``only``."""
        df = self._rows(days)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        output_exprs = {
            name: rule.shown.format(column=name) for name, rule in self.rules.items()
        }
        return derive(self._condensed(df).where("NOT _deleted"), **output_exprs).select(
            *self._types
        )

    @cached_property
    def _types(self) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    @cached_property
    def _stored_schema(self) -> str:
        empty_df = self._spark.range(0).selectExpr(
            *(f"NULL AS {name}" for name in self._types)
        )
        return ", ".join(
            map(" ".join, self._versioned(empty_df, "0", "0", "false").dtypes)
        )

    def _versioned(
        self, df: DataFrame, version: str, order: str, delete: str
    ) -> DataFrame:
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self._types.items()
        )
        version_expr = (
            f"struct(BIGINT({version}) AS major, BIGINT({order}) AS minor) AS _version"
        )
        storage_exprs = {
            name: rule.stored.format(column=name) for name, rule in self.rules.items()
        }
        return derive(
            df.selectExpr(*cast_exprs, version_expr, f"{delete} AS _deleted"),
            **storage_exprs,
        )

    def _condensed(self, df: DataFrame) -> DataFrame:
        latest_value_columns = [
            name for name in self._types if name not in (*self.keys, *self.rules)
        ]
        latest_expr = f"max_by(struct({', '.join([*latest_value_columns, '_version', '_deleted'])}), _version)"
        merge_exprs = {
            name: rule.merged.format(column=name) for name, rule in self.rules.items()
        }
        return (
            df.groupBy(*self.keys)
            .agg(*aliased_columns(_newest=latest_expr, **merge_exprs))
            .select(*self.keys, "_newest.*", *merge_exprs)
        )


class BatchContext(NamedTuple):
    """Identifies a micro-batch or job run. A replay has the same ``number`` and ``write_id``."""

    number: int
    write_id: str


class VehicleState(KeyedTable):
    """State that a job persists between batches, with one row per vehicle."""

    keys = ("vehicle_id",)

    def advance(
        self,
        readings: DataFrame,
        step: BatchContext,
        update_state: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``update_state`` to the state of the vehicles in ``readings`` and upsert the result.

        Idle vehicles are neither processed nor written. State is committed last, so an interrupted
        batch is retried from the same state and a completed batch is skipped.
        """
        if self.has(step.write_id):
            return
        vehicle_ids = readings.select("vehicle_id").distinct()
        is_first_write = not any(self._live(self._list()).values())
        previous_state = (
            self.read().limit(0)
            if is_first_write
            else stage(self.read(only=vehicle_ids), "state")
        )
        self.write(
            update_state(previous_state), step.write_id, version=str(step.number)
        )
        if len(self._live(self._list())[self._writes]) >= STEPS_PER_COMPACTION:
            self.compact()
            for folder, name in self._made_here.intersection(self._unused()):
                folder.remove(name)
                self._made_here.remove((folder, name))
