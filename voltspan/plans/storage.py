"""Queries that write sessions to keyed tables and maintain the existing cell table."""

from pyspark.sql import DataFrame, SparkSession

from voltspan.jobs.backfill import RepairableSessions
from voltspan.jobs.incremental import IncrementalSessions
from voltspan.jobs.store import compact_store, migrate_store, validate_writes
from voltspan.operators import cells
from voltspan.operators.quality import with_lateness
from voltspan.operators.readings import within
from voltspan.operators.session_log import filter_valid_writes
from voltspan.operators.sessions import with_session_measures
from voltspan.plans import MIDDLE_DAY, REPORT_DAYS
from voltspan.sinks.sessions import SessionTable
from voltspan.sources.archive import load
from voltspan.sources.replay import split_by_range
from voltspan.workspace import scratch_path, stage

_LOG_PARTS = 3


def _load_distinct_writes(spark: SparkSession, archive: str) -> DataFrame:
    return filter_valid_writes(load(spark, archive, "session_log")).dropDuplicates(
        ["put_id"]
    )


def sink_sessions_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the session log into an empty table in sequential batches and return the stored sessions."""
    table = SessionTable(spark, scratch_path(spark, "sessions"))
    batches = split_by_range(load(spark, archive, "session_log"), "put_id", _LOG_PARTS)
    for batch_no, batch_df in enumerate(batches, start=1):
        table.upsert(batch_df, f"log-{batch_no}", order="put_id", writer="batch")
    return table.sessions()


def filter_invalid_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Split the session log into valid and rejected writes and return the rejected ones."""
    output_dir = scratch_path(spark, "screened")
    log_df = load(spark, archive, "session_log")
    _, rejected_df = validate_writes(
        log_df, f"{output_dir}/valid", f"{output_dir}/rejected"
    )
    return rejected_df


def session_cells(spark: SparkSession, archive: str) -> DataFrame:
    """Convert each valid write to string cells for bulk loading into a wide-column table."""
    return cells.session_cells(_load_distinct_writes(spark, archive), "put_id")


def session_row_key(spark: SparkSession, archive: str) -> DataFrame:
    """Return the row key of each valid write."""
    return with_session_measures(_load_distinct_writes(spark, archive)).select(
        "put_id", "row_key"
    )


def session_duration(spark: SparkSession, archive: str) -> DataFrame:
    """Return the session duration of each valid write in whole minutes."""
    writes_df = with_session_measures(_load_distinct_writes(spark, archive))
    return writes_df.select("put_id", "start_ts", "end_ts", "duration_min")


def session_soc_delta(spark: SparkSession, archive: str) -> DataFrame:
    """Return the SOC delta (end minus start) of each valid write."""
    writes_df = with_session_measures(_load_distinct_writes(spark, archive))
    return writes_df.select("put_id", "start_soc", "end_soc", "soc_delta")


def store_current_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Compact the versioned cell table into one current row per key."""
    return compact_store(
        load(spark, archive, "session_store"), scratch_path(spark, "compacted")
    )


def store_migrate_old_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Migrate the cell table to a typed table, handling both row key formats."""
    output_dir = scratch_path(spark, "migrated")
    store_df = load(spark, archive, "session_store")
    return migrate_store(store_df, f"{output_dir}/sessions", f"{output_dir}/quarantine")


def incremental_daily_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Build all sessions in three incremental runs: the dates before, on and after the middle report day."""
    readings_df = load(spark, archive, "readings")
    table = IncrementalSessions(spark, scratch_path(spark, "incremental"))
    date_filters = (
        MIDDLE_DAY.starts_after("ts"),
        MIDDLE_DAY.contains("ts"),
        MIDDLE_DAY.ends_before("ts"),
    )
    for run_no, date_filter in enumerate(date_filters, start=1):
        table.extend(readings_df.where(date_filter), run_no)
    return table.read()


def late_data_backfill(spark: SparkSession, archive: str) -> DataFrame:
    """Build the report period's sessions from on-time readings, backfill late ones, and return the changes."""
    lateness_df = with_lateness(load(spark, archive, "readings"))
    readings_df = stage(within(lateness_df, REPORT_DAYS), "judged-readings")
    table = RepairableSessions(spark, scratch_path(spark, "repairable"))
    table.build(readings_df.where("behind_s IS NULL"), "punctual")
    return table.repair(readings_df, readings_df.where("behind_s IS NOT NULL"), "late")
