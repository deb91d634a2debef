"""Apply sender-provided corrections to quarantined telemetry lines."""

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.times import date_of
from voltspan.jobs.backfill import RepairableSessions
from voltspan.operators.joins import lookup_join
from voltspan.operators.telemetry import (
    LINE_ORDER,
    get_accepted_readings,
    parse_lines,
    rejected,
)
from voltspan.sinks.keyed import KeyedTable
from voltspan.sinks.readings import drop_accepted_line_text
from voltspan.sinks.tables import AppendOnlyTable
from voltspan.workspace import stage

_LINE_KEY = ["file_id", "line_no"]


class _AcceptedLines(AppendOnlyTable):
    kind = "accepted_lines"
    schema = """file_id BIGINT, line_no BIGINT, vehicle_id STRING, ts TIMESTAMP_NTZ, current_a DOUBLE,
        soc DOUBLE, temp_max INT, temp_min INT"""
    day = date_of("ts")


class _RecoveredLines(KeyedTable):
    """Recovered readings, keyed by line so that retrying an interrupted replay cannot create duplicates."""

    kind = "recovered_lines"
    schema = _AcceptedLines.schema
    keys = _LINE_KEY


class _QuarantinedLines(KeyedTable):
    kind = "damaged_lines"
    schema = "file_id BIGINT, line_no BIGINT, line_text STRING, reason STRING"
    keys = _LINE_KEY


class CorrectableTelemetry:
    """The readings, ``quarantine`` and batch ``sessions`` tables for archived lines, stored under one path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._accepted = _AcceptedLines(spark, f"{path}/accepted")
        self._recovered = _RecoveredLines(spark, f"{path}/recovered")
        self.quarantine = _QuarantinedLines(spark, f"{path}/quarantine")
        self.sessions = RepairableSessions(spark, f"{path}/sessions", LINE_ORDER)

    def readings(self) -> DataFrame:
        return self._accepted.read().union(self._recovered.read())

    def load(self, lines_df: DataFrame) -> None:
        """Run the initial load of the readings, quarantine and sessions tables. Later calls are no-ops."""
        if not self.sessions.has("load"):
            parsed_df = stage(drop_accepted_line_text(parse_lines(lines_df)), "lines")
            self._accepted.append(get_accepted_readings(parsed_df), "load")
            self.quarantine.write(rejected(parsed_df), "load")
            self.sessions.build(self.readings(), "load")

    def replay(self, corrections_df: DataFrame, write_id: str) -> DataFrame:
        """Recover the quarantined lines whose latest correction is valid, and return the changed sessions.

        Each change includes its vehicle's ``recovered_lines`` count. Lines are deleted from the quarantine
        last, so an interrupted replay is safe to retry and rerunning a completed one is a no-op.
        """
        latest_df = corrections_df.groupBy(*_LINE_KEY).agg(
            *aliased_columns(line_text="max_by(corrected_text, correction_id)")
        )
        candidates_df = latest_df.where("line_text IS NOT NULL").join(
            self.quarantine.read(), _LINE_KEY, "left_semi"
        )
        recovered_df = stage(
            get_accepted_readings(parse_lines(candidates_df)), "recovered"
        )
        self._recovered.write(recovered_df, write_id)
        changes_df = self.sessions.repair(self.readings(), recovered_df, write_id)
        self.quarantine.write(
            derive(recovered_df, line_text="NULL", reason="NULL"),
            write_id,
            delete="true",
        )
        counts_df = recovered_df.groupBy("vehicle_id").agg(
            *aliased_columns(recovered_lines="count(*)")
        )
        return lookup_join(changes_df, counts_df, "vehicle_id", spread_by=["start_ts"])
