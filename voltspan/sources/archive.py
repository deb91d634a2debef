"""The fleet archive: a directory with one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from voltspan import schemas

TABLE_SCHEMAS = {
    "readings": schemas.READINGS_SCHEMA,
    "telemetry_lines": schemas.TELEMETRY_LINES_SCHEMA,
    "session_log": schemas.SESSION_LOG_SCHEMA,
    "session_store": schemas.SESSION_STORE_SCHEMA,
    "note_lines": schemas.NOTE_LINES_SCHEMA,
    "line_corrections": schemas.LINE_CORRECTIONS_SCHEMA,
    "report_periods": schemas.REPORT_PERIODS,
}


def load(spark: SparkSession, archive_path: str, table_name: str) -> DataFrame:
    """Read ``<archive_path>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{archive_path}/{table_name}.parquet"
    )
