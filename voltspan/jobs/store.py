"""Session store maintenance: write log validation, and cell table compaction and migration."""

from pyspark.sql import DataFrame

from voltspan.operators.cells import get_latest_rows, parse_rows, rekey_sessions
from voltspan.operators.session_log import get_rejected_writes, filter_valid_writes
from voltspan.workspace import save, stage


def validate_writes(
    log_df: DataFrame, valid_path: str, rejected_path: str
) -> tuple[DataFrame, DataFrame]:
    """Split a write log into valid and rejected writes and save them as two new tables."""
    return save(filter_valid_writes(log_df), valid_path), save(
        get_rejected_writes(log_df), rejected_path
    )


def compact_store(cells_df: DataFrame, target_path: str) -> DataFrame:
    """Write the latest row for each key of a versioned cell table to a new table."""
    return save(get_latest_rows(cells_df), target_path)


def migrate_store(
    cells_df: DataFrame, target_path: str, quarantine_path: str
) -> DataFrame:
    """Migrate a cell table's sessions to a new typed table, with one key per session.

    Unparseable rows are written to ``quarantine_path`` with their original key and the invalid cell.
    """
    parsed_df = stage(parse_rows(get_latest_rows(cells_df)), "parsed-rows")
    parsed_df.where("reason IS NOT NULL").drop("session").write.parquet(quarantine_path)
    return save(rekey_sessions(parsed_df), target_path)
