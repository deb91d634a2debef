"""DuckDB SQL equivalents of the telemetry file queries."""

from voltspan.plans.common_sql import (
    ACCEPTED_LINES,
    BATCH_JOB_SESSIONS,
    CURRENT_ROWS,
    IN_REPORT_DAYS,
    PARSED_LINES,
    ROW_KEY,
    SESSION_MEASURES,
    changed_sessions_sql,
    detect_sessions_sql,
    numbered_readings_sql,
    parse_lines_sql,
    to_int_sql,
)

BATTERY_BATCH_JOB = f"""
SELECT written.*, {to_int_sql("max_temperature")} AS temp_max, {to_int_sql("min_temperature")} AS temp_min
FROM (SELECT {ROW_KEY} AS row_key, vehicle_id, {SESSION_MEASURES} FROM {BATCH_JOB_SESSIONS}) written
LEFT JOIN {CURRENT_ROWS} USING (row_key)"""


def completeness_sql(readings: str) -> str:
    return f"""
SELECT vehicle_id, count(*) AS actual, 8640::BIGINT AS expected, actual / expected * 100 AS pct,
       vehicle_id || ' : ' || (((actual * 100000 // expected + 5) // 10) * 0.01) || '%' AS report
FROM {readings} WHERE {IN_REPORT_DAYS} GROUP BY vehicle_id"""


DATA_COMPLETENESS = completeness_sql(ACCEPTED_LINES)

INGEST_TELEMETRY = f"""
SELECT vehicle_id, ts, current_a, soc, temp_max, temp_min, sign FROM {ACCEPTED_LINES}"""

FILTER_MALFORMED_LINES = f"""
SELECT file_id, line_text, reason FROM {PARSED_LINES} WHERE reason IS NOT NULL"""

SCAN_TEXT_LINES = "SELECT file_id, line_text FROM telemetry_lines"

SCAN_TELEMETRY_CSV = f"""
SELECT file_id, f[1] AS id_text, f[3] AS current_text, f[4] AS soc_text, f[13] AS temp_max_text,
       f[16] AS temp_min_text, f[21] AS stamp_text, f[23] AS year_text, f[24] AS month_text,
       f[25] AS day_text
FROM {PARSED_LINES}"""

EVENT_TIME = f"SELECT file_id, line_no, ts FROM {PARSED_LINES}"

PROJECT_READINGS = f"""
SELECT file_id, line_no, vehicle_id, ts, current_a, soc, temp_max, temp_min FROM {ACCEPTED_LINES}"""

PREVIEW_READINGS = """
SELECT (row_number() OVER (ORDER BY file_id, line_no))::INT AS pos,
       split_part(line_text, ',', 1) AS vehicle_id, line_text
FROM telemetry_lines QUALIFY pos <= 10"""

FILE_QUALITY_REPORT = f"""
SELECT file_id, count(*) AS line_count, count(*) FILTER (ok) AS accepted,
       count(*) FILTER (NOT ok) AS rejected, count(*) FILTER (ok AND occurrence > 1) AS repeated,
       count(DISTINCT vehicle_id) FILTER (ok) AS vehicles,
       min(ts) FILTER (ok) AS first_ts, max(ts) FILTER (ok) AS last_ts,
       max(date_diff('second', ts, arrived_at)) FILTER (ok) AS max_delay_s
FROM (SELECT *, reason IS NULL AS ok,
             row_number() OVER (PARTITION BY line_text ORDER BY file_id, line_no) AS occurrence
      FROM {PARSED_LINES})
GROUP BY file_id"""

PREVIEW_RAW_FILES = f"""
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_no))::INT AS pos,
       split_part(line_text, ',', 1) AS vehicle_id, line_text, reason
FROM {PARSED_LINES} QUALIFY pos <= 10"""

_LINE_ORDER = "ts, current_a, soc"
_REPORT_PERIOD_LINES = numbered_readings_sql(
    PARSED_LINES, f"reason IS NULL AND {IN_REPORT_DAYS}", f"{_LINE_ORDER}, line_text"
)

BATCH_JOB_BOUNDARY_LINES = f"""
WITH sessions AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, session_type ORDER BY session_no) AS n
    FROM {detect_sessions_sql(_REPORT_PERIOD_LINES, 4)}),
edges AS (SELECT *, unnest(['start', 'end']) AS edge, unnest([start_pos, end_pos]) AS pos FROM sessions)
SELECT vehicle_id, session_type, n, edge, {ROW_KEY} AS row_key, ts, line_text
FROM edges LEFT JOIN {_REPORT_PERIOD_LINES} USING (vehicle_id, pos)"""

REPAIR_CLOCK_FAULTS = f"""
WITH runs AS (
    SELECT *, pos - row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY pos) AS run
    FROM {numbered_readings_sql(ACCEPTED_LINES, order="arrived_at, file_id, line_no")}),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN ts > arrived_at OR ts < arrived_at - INTERVAL 30 DAY THEN 'reset'
                   WHEN count(*) OVER same >= 10 AND pos > min(pos) OVER same THEN 'stuck' END AS fault
    FROM runs WINDOW same AS (PARTITION BY vehicle_id, ts, run)),
sound AS (SELECT * FROM judged WHERE fault IS NULL)
SELECT f.file_id, f.line_no, f.vehicle_id, f.ts, f.fault,
       a.ts + to_seconds(least(30 * (f.pos - a.pos), CASE WHEN b.ts > a.ts
           THEN (f.pos - a.pos) * date_diff('second', a.ts, b.ts) // (b.pos - a.pos) END)) AS repaired_ts
FROM judged f
ASOF LEFT JOIN sound a ON a.vehicle_id = f.vehicle_id AND f.pos > a.pos
ASOF LEFT JOIN sound b ON b.vehicle_id = f.vehicle_id AND f.pos < b.pos
WHERE f.fault IS NOT NULL"""

_CORRECTED_LINES = f"""(
    SELECT corrected_text AS line_text
    FROM line_corrections JOIN {PARSED_LINES} USING (file_id, line_no) WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY correction_id DESC) = 1)"""

REPLAY_QUARANTINED_LINES = f"""
WITH stored AS MATERIALIZED {ACCEPTED_LINES},
recovered AS MATERIALIZED (SELECT * FROM {parse_lines_sql(_CORRECTED_LINES)} WHERE reason IS NULL),
together AS (FROM stored UNION ALL BY NAME FROM recovered)
SELECT *
FROM ({changed_sessions_sql(numbered_readings_sql("stored", order=_LINE_ORDER), numbered_readings_sql("together", order=_LINE_ORDER))})
JOIN (SELECT vehicle_id, count(*) AS recovered_lines FROM recovered GROUP BY ALL) USING (vehicle_id)"""
