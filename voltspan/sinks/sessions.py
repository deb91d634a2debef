"""The keyed session table, in typed and wide-column layouts.

Both layouts key sessions by vehicle and start time, resolve each value by last-write-wins, and preserve
values that a write omits, so batch and streaming jobs can share one table. Both are partitioned by
start date. Precedence from lowest to highest is: imported cells, writes replayed from a log (ordered
by ``put_id``), then job writes (ordered by write time).
"""

from collections.abc import Iterable
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.columns import derive
from voltspan.functions.parsing import SCIENTIFIC
from voltspan.functions.times import EPOCH, date_of
from voltspan.operators.cells import parse_rows, session_cells, pivot_cells
from voltspan.operators.resume import DETECTOR_STATE_SCHEMA
from voltspan.operators.session_log import filter_valid_writes
from voltspan.operators.sessions import with_session_measures
from voltspan.schemas import SESSION_STORE_SCHEMA, STORED_SESSION_COLUMNS
from voltspan.sinks.keyed import LATEST_NON_NULL, KeyedTable, MergeRule, VehicleState
from voltspan.sinks.tables import AppendOnlyTable

# The only ordering that holds across writes, so a log can be applied idempotently in arbitrary batches.
LOG_ORDER_COLUMN = "put_id"

_OLDEST_VERSION = f"{-(2**63)}L"


def _version(order: str) -> str:
    return order if order == LOG_ORDER_COLUMN else ""


class SessionSink(Protocol):
    """The interface that jobs use to write sessions. Implement it to support another store."""

    def upsert(
        self, sessions: DataFrame, write_id: str, order: str, writer: str
    ) -> None:
        """Upsert the valid sessions in ``order``. Repeating a ``write_id`` must be a no-op."""


class SessionTable(KeyedTable):
    """One typed row per session.

    ``last_put_id`` is the ``put_id`` of the latest write, if it came from a log. ``written_by`` names
    the job that wrote the key, or is ``both``.
    """

    kind = "sessions"
    schema = """row_key STRING, vehicle_id STRING, session_type STRING, start_ts TIMESTAMP_NTZ,
        end_ts TIMESTAMP_NTZ, duration_min BIGINT, start_soc DOUBLE, end_soc DOUBLE,
        soc_delta DOUBLE, temp_max INT, temp_min INT, last_put_id BIGINT, written_by STRING"""
    keys = ("row_key",)
    rules = {
        "temp_max": LATEST_NON_NULL,
        "temp_min": LATEST_NON_NULL,
        "written_by": MergeRule(
            "IF(min({column}) = max({column}), min({column}), 'both')"
        ),
    }
    day = date_of("start_ts")

    def upsert(
        self, sessions: DataFrame, write_id: str, order: str, writer: str
    ) -> None:
        valid_sessions = with_session_measures(filter_valid_writes(sessions))
        valid_sessions = derive(
            valid_sessions,
            last_put_id=_version(order) or "NULL",
            written_by=f"'{writer}'",
        )
        self.write(valid_sessions, write_id, order, version=_version(order))

    def sessions(self, days: Iterable[date] | None = None) -> DataFrame:
        return self.read(days).select(*STORED_SESSION_COLUMNS)


class CellTable(KeyedTable):
    """One string cell per row, which also preserves manually entered, external and unparseable cells.

    ``written_at`` is the original version of an imported cell, and is null for later writes.
    """

    kind = "cells"
    schema = SESSION_STORE_SCHEMA
    keys = ("row_key", "family", "qualifier")
    day = "try_cast(replace(regexp_extract(row_key, ' ([0-9]{4}/[0-9]+/[0-9]+) [^ ]*$'), '/', '-') AS DATE)"

    def import_cells(self, cells: DataFrame, write_id: str = "import") -> None:
        """Import the versioned cells of an existing table."""
        written_at_micros = f"CAST(written_at - {EPOCH} AS DECIMAL(19, 6)) * 1000000"
        self.write(cells, write_id, order=written_at_micros, version=_OLDEST_VERSION)

    def upsert(
        self, sessions: DataFrame, write_id: str, order: str, writer: str
    ) -> None:
        cells = derive(session_cells(sessions, order), written_at="NULL")
        self.write(cells, write_id, order, version=_version(order))

    def sessions(
        self, days: Iterable[date] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the parseable rows as typed sessions, optionally filtered by day and row key."""
        valid_df = parse_rows(pivot_cells(self.read(days, only)), SCIENTIFIC).where(
            "reason IS NULL"
        )
        typed_sessions = with_session_measures(
            valid_df.selectExpr("row_key AS stored_key", "session.*")
        )
        return derive(typed_sessions, row_key="stored_key").select(
            *STORED_SESSION_COLUMNS
        )


class DetectorState(VehicleState):
    """The session detector's state for each vehicle."""

    kind = "detector_state"
    schema = DETECTOR_STATE_SCHEMA


class BoundaryLines(KeyedTable):
    """The raw lines at which the batch job's sessions start and end, per processed date range."""

    kind = "boundary_lines"
    schema = """first_day DATE, last_day DATE, vehicle_id STRING, session_type STRING, n BIGINT, edge STRING,
        row_key STRING, ts TIMESTAMP_NTZ, line_text STRING"""
    keys = ("first_day", "last_day", "vehicle_id", "session_type", "n", "edge")
    day = "first_day"


class SessionFeed(AppendOnlyTable):
    """An append-only feed with one row per closed session, for consumers that need events.

    ``run_no`` identifies the job run that appended each row, so that restarts can be audited.
    """

    kind = "session_feed"
    schema = """vehicle_id STRING, session_no BIGINT, run_no INT, session_type STRING,
        start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, duration_min BIGINT, start_soc DOUBLE,
        end_soc DOUBLE, soc_delta DOUBLE, ended_by STRING, temp_max INT, temp_min INT,
        closed_seq BIGINT"""

    def __init__(self, spark: SparkSession, path: str, run_no: int = 1) -> None:
        super().__init__(spark, path)
        self._run_no = run_no

    def upsert(
        self, sessions: DataFrame, write_id: str, order: str, writer: str
    ) -> None:
        self.append(derive(sessions, run_no=str(self._run_no)), write_id)
