"""DuckDB SQL equivalents of the session queries."""

from voltspan.plans.common_sql import (
    READINGS_WITH_HOLD_TIME,
    HISTORIES,
    REPORT_PERIOD_HISTORIES,
    ROW_KEY,
    SESSION_MEASURES,
    closed_sessions_sql,
    debounce_sql,
    detect_sessions_sql,
    sign_runs_sql,
)

_REPORT_PERIOD_SESSIONS = detect_sessions_sql(REPORT_PERIOD_HISTORIES, 4)

_SESSION_READINGS = f"""(
    SELECT r.*, session_no, session_type, start_ts, start_soc, end_soc
    FROM {sign_runs_sql(READINGS_WITH_HOLD_TIME)} r
    ASOF LEFT JOIN {detect_sessions_sql(HISTORIES, 4)} s ON s.vehicle_id = r.vehicle_id AND r.pos >= s.start_pos)"""

SESSIONS_BATCH = f"""
SELECT vehicle_id, session_no, {ROW_KEY} AS row_key, {SESSION_MEASURES} FROM {_REPORT_PERIOD_SESSIONS}"""

SESSIONS_GAP_SPLIT = f"""
SELECT vehicle_id, session_no, {SESSION_MEASURES}, ended_by FROM {closed_sessions_sql(HISTORIES)}"""

SESSION_TEMPERATURE_EXTREMES = f"""
SELECT vehicle_id, session_no, start_ts, temp_max, temp_min FROM {closed_sessions_sql(HISTORIES)}"""

SIGN_RUNS = f"""
SELECT vehicle_id, run_no, sign, count(*) AS run_length, arg_min(seq, pos) AS anchor_seq,
       min(ts) AS anchor_ts, arg_min(soc, pos) AS anchor_soc, max(ts) AS last_ts
FROM {sign_runs_sql(HISTORIES)} GROUP BY ALL"""

CHARGE_STATE = f"""
SELECT vehicle_id, pos, seq, ts, sign, counter,
       CASE mode WHEN 1 THEN 'discharge' WHEN -1 THEN 'charge' ELSE 'unknown' END AS mode
FROM {debounce_sql(HISTORIES, 4)}"""

DEBOUNCE_COUNTER = (
    f"SELECT vehicle_id, pos, seq, ts, sign, counter FROM {debounce_sql(HISTORIES, 5)}"
)

_ROW_NUMBER_BY_TYPE = (
    "row_number() OVER (PARTITION BY vehicle_id, session_type ORDER BY session_no)"
)

SESSION_BOUNDARIES = f"""
WITH counted AS (SELECT *, {_ROW_NUMBER_BY_TYPE} AS n FROM {_REPORT_PERIOD_SESSIONS}),
edges AS (
    SELECT vehicle_id, session_type, n, unnest(['start', 'end']) AS edge,
           unnest([start_pos, end_pos]) AS pos
    FROM counted)
SELECT vehicle_id, session_type, n, edge, seq, ts, current_a, soc
FROM edges JOIN {REPORT_PERIOD_HISTORIES} USING (vehicle_id, pos)"""

PAIR_SESSION_BOUNDS = f"""
SELECT vehicle_id, session_type, {_ROW_NUMBER_BY_TYPE} AS n, start_ts, end_ts, start_soc, end_soc
FROM {_REPORT_PERIOD_SESSIONS}"""

CLOSE_TRAILING_SESSION = f"""
SELECT vehicle_id, session_no, {SESSION_MEASURES} FROM {_REPORT_PERIOD_SESSIONS} WHERE ended_by IS NULL"""

PARKING_GAPS = f"""
SELECT j.vehicle_id, d.ts AS gap_start_ts, j.ts AS gap_end_ts,
       date_diff('second', d.ts, j.ts) // 60 AS gap_min, d.soc AS soc_before, j.soc AS soc_after
FROM {debounce_sql(HISTORIES, 5)} j
JOIN {HISTORIES} d ON d.vehicle_id = j.vehicle_id AND d.pos = j.drive_pos
WHERE j.mode = 1 AND j.sign = 1 AND date_diff('second', d.ts, j.ts) >= 1800"""

READINGS_WITH_SESSION = f"""
SELECT vehicle_id, pos, seq, ts, soc, session_no, session_type,
       date_diff('second', start_ts, ts) AS elapsed_s, soc - start_soc AS soc_since_start
FROM {_SESSION_READINGS}"""

SESSION_AMP_HOURS = f"""
SELECT vehicle_id, session_no, session_type, start_ts, sum(held_s)::BIGINT AS covered_s,
       sum(if(sign = -1, -current_a * held_s / 3600, 0)) AS ah_in,
       sum(if(sign = 1, current_a * held_s / 3600, 0)) AS ah_out
FROM {_SESSION_READINGS} WHERE session_no IS NOT NULL GROUP BY ALL"""

BRAKING_PULSES = f"""
WITH runs AS (
    SELECT vehicle_id, session_no, start_ts, run_no, sign, count(*) AS n, min(current_a) AS lowest
    FROM {_SESSION_READINGS} WHERE session_type = 'discharge' GROUP BY ALL)
SELECT vehicle_id, session_no, start_ts, sum(n)::BIGINT AS reading_count,
       count(*) FILTER (sign = -1) AS pulses, sum(if(sign = -1, n, 0))::BIGINT AS pulse_readings,
       max(if(sign = -1, n, 0)) AS longest_pulse, min(lowest) FILTER (sign = -1) AS strongest_a
FROM runs GROUP BY ALL"""

PACK_CAPACITY_ESTIMATE = f"""
WITH charges AS (
    SELECT vehicle_id, session_no, end_soc - start_soc AS gain,
           sum(if(sign = -1, -current_a * held_s / 3600, 0)) AS ah
    FROM {_SESSION_READINGS}
    WHERE session_type = 'charge' AND start_soc >= 0 AND end_soc <= 100 AND end_soc - start_soc >= 20
    GROUP BY ALL)
SELECT vehicle_id, count(*) AS charges, median(100 / gain * ah) AS capacity_ah
FROM charges GROUP BY ALL"""

DEBOUNCE_SWEEP = " UNION ALL ".join(
    f"""
SELECT {debounce_threshold} AS k, session_type, count(*) AS sessions, count(DISTINCT vehicle_id) AS vehicles,
       sum(date_diff('second', start_ts, end_ts) // 60)::BIGINT AS total_min,
       count(*) FILTER (date_diff('second', start_ts, end_ts) < 300) AS short_sessions
FROM {detect_sessions_sql(HISTORIES, debounce_threshold)} GROUP BY session_type"""
    for debounce_threshold in range(1, 9)
)

PARKING_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""
SELECT {gap_minutes} AS gap_minutes, count(*) AS trips,
       count(*) FILTER (ended_by = 'parking') AS parking_ends,
       count(*) FILTER (end_ts = start_ts) AS empty_trips,
       coalesce(sum(date_diff('second', start_ts, end_ts) // 60), 0)::BIGINT AS total_min
FROM {closed_sessions_sql(HISTORIES, gap_minutes * 60)} WHERE session_type = 'discharge'"""
    for gap_minutes in (5, 15, 30, 60, 120)
)

BATCH_STREAM_RECONCILIATION = f"""
WITH pairs AS (
    SELECT b.vehicle_id, b.session_no, b.session_type, b.start_ts, b.end_ts,
           s.session_type = b.session_type AS same_type,
           s.start_ts = b.start_ts AND s.end_ts = b.end_ts AS same_times,
           date_diff('second', greatest(s.start_ts, b.start_ts), least(s.end_ts, b.end_ts)) AS shared_s
    FROM {_REPORT_PERIOD_SESSIONS} b
    LEFT JOIN {closed_sessions_sql(HISTORIES)} s
        ON s.vehicle_id = b.vehicle_id AND s.start_ts <= b.end_ts AND b.start_ts <= s.end_ts)
SELECT vehicle_id, session_no, session_type, start_ts, end_ts,
       count(same_type) FILTER (shared_s > 0) AS overlap_count,
       sum(if(same_type, shared_s, 0))::BIGINT AS same_type_s,
       sum(if(NOT same_type, shared_s, 0))::BIGINT AS other_type_s,
       date_diff('second', start_ts, end_ts) - same_type_s - other_type_s AS uncovered_s,
       coalesce(bool_or(same_type AND same_times), false) AS exact_match
FROM pairs GROUP BY vehicle_id, session_no, session_type, start_ts, end_ts"""

_INTERVAL = "vehicle_id, start_ts, end_ts, start_soc, end_soc, session_type"

UNION_SESSION_TYPES = f"""
SELECT {_INTERVAL} FROM {_REPORT_PERIOD_SESSIONS} WHERE session_type = 'charge'
UNION ALL
SELECT {_INTERVAL} FROM {detect_sessions_sql(REPORT_PERIOD_HISTORIES, 5, 1800)} WHERE session_type = 'discharge'"""
