"""Expected final output of the streaming queries, computed in DuckDB SQL over the full tables."""

from voltspan.plans.common_sql import (
    ACCEPTED_LINES,
    BATCH_JOB_SESSIONS,
    DELIVERED_HISTORIES,
    LOGGED_SESSIONS,
    ON_TIME_HISTORIES,
    READINGS_WITH_LAG,
    ROW_KEY,
    SESSION_MEASURES,
    STREAM_JOB_SESSIONS,
    USABLE_READINGS,
    closed_sessions_sql,
    debounce_sql,
    detect_sessions_sql,
    upsert_sql,
)

_STORED_COLUMNS = (
    f"{ROW_KEY} AS row_key, vehicle_id, {SESSION_MEASURES}, temp_max, temp_min"
)

BATTERY_STREAM_JOB = f"SELECT {_STORED_COLUMNS} FROM {STREAM_JOB_SESSIONS}"

_WRITES_OF_BOTH_JOBS = f"""(
    SELECT *, if(count(*) OVER (PARTITION BY vehicle_id, start_ts) = 2, 'both', job) AS written_by
    FROM (SELECT *, 1 AS turn, 'stream' AS job FROM {STREAM_JOB_SESSIONS}
          UNION ALL BY NAME
          SELECT * EXCLUDE (temp_max, temp_min), 2 AS turn, 'batch' AS job FROM {BATCH_JOB_SESSIONS}))"""

BOTH_JOBS_ONE_TABLE = f"""
SELECT {_STORED_COLUMNS}, written_by FROM {upsert_sql(_WRITES_OF_BOTH_JOBS, "turn")}"""

STREAM_CHECKPOINT_RESUME = f"""
SELECT vehicle_id, session_no, if(arrived_at < '2015-05-06 12:00:00', 1, 2) AS run_no,
       {SESSION_MEASURES}, temp_max, temp_min
FROM {closed_sessions_sql(DELIVERED_HISTORIES)}
LEFT JOIN (SELECT vehicle_id, pos AS closed_pos, arrived_at FROM {DELIVERED_HISTORIES})
    USING (vehicle_id, closed_pos)"""

STREAM_TELEMETRY_FILES = f"""
SELECT file_id, ts::DATE AS reading_date, vehicle_id, ts, current_a, soc, temp_max, temp_min
FROM {ACCEPTED_LINES}"""

STREAM_SESSIONS = f"""
SELECT vehicle_id, session_no, {SESSION_MEASURES}, ended_by, temp_max, temp_min, closed_seq
FROM {closed_sessions_sql(ON_TIME_HISTORIES)}
LEFT JOIN (SELECT vehicle_id, pos AS closed_pos, seq AS closed_seq FROM {ON_TIME_HISTORIES})
    USING (vehicle_id, closed_pos)"""

STREAM_EMIT_CLOSED = f"""
SELECT vehicle_id, count(*) AS emitted, count(*) AS last_session_no, max(end_ts) AS closed_until
FROM {closed_sessions_sql(ON_TIME_HISTORIES)} GROUP BY vehicle_id"""

STREAM_VEHICLE_STATE = f"""
SELECT vehicle_id, CASE mode WHEN 1 THEN 'discharge' WHEN -1 THEN 'charge' ELSE 'unknown' END AS mode,
       counter, start_ts AS open_start_ts, start_soc AS open_start_soc, ts AS last_ts,
       soc AS last_soc, late_rows
FROM (SELECT * FROM {debounce_sql(ON_TIME_HISTORIES, 5)}
      QUALIFY pos = max(pos) OVER (PARTITION BY vehicle_id))
LEFT JOIN (SELECT * FROM {detect_sessions_sql(ON_TIME_HISTORIES, 5, 1800)} WHERE ended_by IS NULL) USING (vehicle_id)
LEFT JOIN (SELECT vehicle_id, count(*) FILTER (behind_s > 0) AS late_rows
           FROM {READINGS_WITH_LAG} GROUP BY vehicle_id) USING (vehicle_id)"""

STREAM_SINK_SESSIONS = (
    f"SELECT {_STORED_COLUMNS}, put_id AS last_put_id FROM {LOGGED_SESSIONS}"
)

STREAM_HOURLY_COMPLETENESS = f"""
SELECT vehicle_id, date_trunc('hour', ts) AS hour_start, count(*) AS actual, actual / 120 * 100 AS pct
FROM {USABLE_READINGS} GROUP BY 1, 2"""

STREAM_DAILY_TOTALS = f"""
SELECT start_ts::DATE AS start_date, session_type, count(*) AS sessions,
       sum(length_s)::BIGINT AS total_s, sum(abs(end_soc - start_soc)) AS soc_moved
FROM {LOGGED_SESSIONS} GROUP BY ALL"""

STREAM_OVERHEAT_ALERTS = f"""
WITH kept AS {ON_TIME_HISTORIES}
SELECT min(hot.seq) AS raised_seq, hot.vehicle_id, min(hot.ts) AS raised_ts, cool.ts AS cleared_ts,
       max(hot.temp_max) AS peak_temp
FROM (SELECT * FROM kept WHERE temp_max BETWEEN 45 AND 100) hot
ASOF LEFT JOIN (SELECT * FROM kept WHERE temp_max <= 40) cool
    ON cool.vehicle_id = hot.vehicle_id AND hot.pos < cool.pos
GROUP BY hot.vehicle_id, cool.pos, cool.ts"""

STREAM_SILENCE_ALERTS = f"""
SELECT vehicle_id, ts AS silent_since_ts, soc AS last_soc,
       lead(ts) OVER (PARTITION BY vehicle_id ORDER BY pos) AS resumed_ts
FROM {ON_TIME_HISTORIES}
QUALIFY coalesce(resumed_ts, max(ts) OVER ()) >= ts + INTERVAL 12 HOUR"""

_LINES_WITH_MAX_TS = f"""(
    SELECT *, max(ts) OVER (PARTITION BY vehicle_id ORDER BY arrived_at
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS newest_ts
    FROM {ACCEPTED_LINES})"""

STREAM_DELIVERY_REPORT = f"""
WITH deliveries AS (
    SELECT vehicle_id, arrived_at, count(*) AS received, count(*) FILTER (ts < newest_ts) AS late_rows
    FROM {_LINES_WITH_MAX_TS} GROUP BY ALL),
closings AS (
    SELECT s.vehicle_id, arrived_at, count(*) AS sessions
    FROM {closed_sessions_sql(DELIVERED_HISTORIES)} s
    LEFT JOIN {DELIVERED_HISTORIES} r ON r.vehicle_id = s.vehicle_id AND r.pos = s.closed_pos GROUP BY ALL)
SELECT deliveries.*, coalesce(sessions, 0) AS sessions_closed
FROM deliveries LEFT JOIN closings USING (vehicle_id, arrived_at)"""

STREAM_JOB_LATE_REPORT = f"""
SELECT vehicle_id, file_id, arrived_at, ts, current_a, soc, temp_max, temp_min, newest_ts,
       date_diff('second', ts, newest_ts) AS behind_s,
       count(*) OVER (PARTITION BY vehicle_id) AS vehicle_late_rows
FROM {_LINES_WITH_MAX_TS} WHERE ts < newest_ts"""
