"""DuckDB SQL equivalents of the storage queries."""

from voltspan.plans.common_sql import (
    CURRENT_ROWS,
    HISTORIES,
    IN_REPORT_DAYS,
    LOGGED_SESSIONS,
    READINGS_WITH_LAG,
    REPORT_PERIOD_HISTORIES,
    ROW_KEY,
    SESSION_MEASURES,
    VALID_WRITES,
    changed_sessions_sql,
    detect_sessions_sql,
    numbered_readings_sql,
    to_double_sql,
    to_int_sql,
    to_timestamp_sql,
    upsert_sql,
)

_WRITES_WITH_MEASURES = f"""(
    SELECT put_id, {ROW_KEY} AS row_key, vehicle_id, {SESSION_MEASURES}, temp_max, temp_min
    FROM {VALID_WRITES})"""

SINK_SESSIONS_UPSERT = f"""
SELECT {ROW_KEY} AS row_key, vehicle_id, {SESSION_MEASURES}, temp_max, temp_min FROM {LOGGED_SESSIONS}"""

FILTER_INVALID_SESSIONS = """
SELECT put_id, vehicle_id, session_type, start_ts, end_ts,
       CASE WHEN start_ts IS NULL THEN 'start_ts'
            WHEN end_ts IS NULL THEN 'end_ts'
            WHEN start_soc IS NULL OR NOT isfinite(start_soc) THEN 'start_soc'
            WHEN end_soc IS NULL OR NOT isfinite(end_soc) THEN 'end_soc' END AS reason,
       count(*) AS copies
FROM session_log WHERE reason IS NOT NULL GROUP BY ALL"""

SESSION_CELLS = f"""
SELECT put_id, qualifier, row_key, 'data' AS family, cell_value
FROM (UNPIVOT (
    SELECT put_id, row_key, vehicle_id AS "ID", session_type AS "TYPE",
           strftime(start_ts, '%Y/%m/%d %H:%M:%S') AS "STARTTIME",
           strftime(end_ts, '%Y/%m/%d %H:%M:%S') AS "ENDTIME", duration_min::VARCHAR AS "DURATION",
           start_soc::VARCHAR AS "STARTSOC", end_soc::VARCHAR AS "ENDSOC",
           soc_delta::VARCHAR AS "DIFFERENCESOC", temp_max::VARCHAR AS "MAXTEMPERATURE",
           temp_min::VARCHAR AS "MINTEMPERATURE"
    FROM {_WRITES_WITH_MEASURES})
    ON COLUMNS(* EXCLUDE (put_id, row_key)) INTO NAME qualifier VALUE cell_value)"""

SESSION_ROW_KEY = f"SELECT put_id, row_key FROM {_WRITES_WITH_MEASURES}"

SESSION_DURATION = (
    f"SELECT put_id, start_ts, end_ts, duration_min FROM {_WRITES_WITH_MEASURES}"
)

SESSION_SOC_DELTA = (
    f"SELECT put_id, start_soc, end_soc, soc_delta FROM {_WRITES_WITH_MEASURES}"
)

STORE_CURRENT_ROWS = f"SELECT * FROM {CURRENT_ROWS}"

_PARSEABLE_ROWS = f"""(
    SELECT *, count(*) OVER (PARTITION BY vehicle_id, start_ts) AS old_rows
    FROM (SELECT row_key AS old_key, last_written_at, id_text AS vehicle_id, type_text AS session_type,
                 {to_timestamp_sql("start_time")} AS start_ts, {to_timestamp_sql("end_time")} AS end_ts,
                 {to_double_sql("start_soc", exponent="")} AS start_soc,
                 {to_double_sql("end_soc", exponent="")} AS end_soc,
                 {to_int_sql("max_temperature")} AS temp_max, {to_int_sql("min_temperature")} AS temp_min
          FROM {CURRENT_ROWS})
    WHERE vehicle_id <> '' AND session_type IN ('charge', 'discharge') AND start_ts IS NOT NULL
      AND end_ts IS NOT NULL AND start_soc IS NOT NULL AND end_soc IS NOT NULL)"""

STORE_MIGRATE_OLD_ROWS = f"""
SELECT {ROW_KEY} AS row_key, vehicle_id, {SESSION_MEASURES}, temp_max, temp_min, old_rows
FROM {upsert_sql(_PARSEABLE_ROWS, "last_written_at, old_key")}"""

INCREMENTAL_DAILY_SESSIONS = f"""
SELECT s.vehicle_id, session_no, session_type, start_ts, end_ts, start_soc, end_soc,
       CASE WHEN r.ts < '2015-05-06' THEN 1 WHEN r.ts < '2015-05-07' THEN 2 ELSE 3 END AS first_run
FROM {detect_sessions_sql(HISTORIES, 4)} s
LEFT JOIN {HISTORIES} r ON r.vehicle_id = s.vehicle_id AND r.pos = s.opened_pos"""

_ON_TIME_REPORT_HISTORIES = numbered_readings_sql(
    READINGS_WITH_LAG, f"behind_s = 0 AND {IN_REPORT_DAYS}"
)

LATE_DATA_BACKFILL = changed_sessions_sql(
    _ON_TIME_REPORT_HISTORIES, REPORT_PERIOD_HISTORIES
)
