"""Schemas of the tables that the library reads and writes."""

# Typed messages. ``seq`` increases in arrival order; rows with the same ``seq`` are duplicates.
READINGS_SCHEMA = (
    "seq BIGINT, vehicle_id STRING, ts TIMESTAMP_NTZ, current_a DOUBLE, soc DOUBLE, "
    "temp_max INT, temp_min INT"
)

# Archived text files, one row per line.
TELEMETRY_LINES_SCHEMA = (
    "file_id BIGINT, line_no BIGINT, arrived_at TIMESTAMP_NTZ, line_text STRING"
)
NOTE_LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line_text STRING"

# Sessions as sent to a sink. ``put_id`` is the write order; rows with the same ``put_id`` are duplicates.
SESSION_LOG_SCHEMA = (
    "put_id BIGINT, vehicle_id STRING, session_type STRING, start_ts TIMESTAMP_NTZ, "
    "end_ts TIMESTAMP_NTZ, start_soc DOUBLE, end_soc DOUBLE, temp_max INT, temp_min INT"
)

# Versioned string cells of a wide-column session table.
SESSION_STORE_SCHEMA = "row_key STRING, family STRING, qualifier STRING, cell_value STRING, written_at TIMESTAMP_NTZ"

# Replacements for malformed lines. ``correction_id`` is the submission order.
LINE_CORRECTIONS_SCHEMA = (
    "correction_id BIGINT, file_id BIGINT, line_no BIGINT, corrected_text STRING"
)

REPORT_PERIODS = "period_id BIGINT, start_date DATE, end_date DATE"

SENSOR_COLUMNS = ("current_a", "soc", "temp_max", "temp_min")
TEMPERATURE_COLUMNS = ("temp_max", "temp_min")
SESSION_VALUE_COLUMNS = (
    "session_type",
    "start_ts",
    "end_ts",
    "duration_min",
    "start_soc",
    "end_soc",
    "soc_delta",
)
STORED_SESSION_COLUMNS = (
    "row_key",
    "vehicle_id",
    *SESSION_VALUE_COLUMNS,
    *TEMPERATURE_COLUMNS,
)
