"""DuckDB subqueries shared by several SQL definitions.

They implement the rules as directly as SQL allows and share no code with the Spark implementation.
Lookups use outer joins even where they always match, to stop DuckDB from joining on vehicle_id alone.
"""

IN_REPORT_DAYS = "ts::DATE BETWEEN DATE '2015-05-05' AND DATE '2015-05-07'"

USABLE_READINGS = """(
    SELECT *, CASE WHEN current_a < 0 THEN -1 ELSE 1 END AS sign
    FROM readings
    WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND isfinite(current_a) AND isfinite(soc))"""

READINGS_WITH_LAG = f"""(
    SELECT *, date_diff('second', ts, max(ts) OVER (PARTITION BY vehicle_id ORDER BY seq)) AS behind_s
    FROM {USABLE_READINGS})"""


def numbered_readings_sql(
    readings: str, condition: str = "true", order: str = "ts, seq"
) -> str:
    """Build a subquery that filters readings and adds ``pos``, a 1-based row number per vehicle."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY {order}) AS pos
    FROM {readings} WHERE {condition})"""


HISTORIES = numbered_readings_sql(USABLE_READINGS)
REPORT_PERIOD_HISTORIES = numbered_readings_sql(USABLE_READINGS, IN_REPORT_DAYS)
ON_TIME_HISTORIES = numbered_readings_sql(READINGS_WITH_LAG, "behind_s = 0")

READINGS_WITH_HOLD_TIME = f"""(
    SELECT *, CASE WHEN wait_s <= 300 THEN wait_s ELSE 0 END AS held_s
    FROM (SELECT *, date_diff('second', ts, lead(ts) OVER (PARTITION BY vehicle_id ORDER BY pos)) AS wait_s
          FROM {HISTORIES}))"""

ROW_KEY = "vehicle_id || ' ' || strftime(start_ts, '%Y/%m/%d %H:%M:%S')"
SESSION_MEASURES = """session_type, start_ts, end_ts,
    date_diff('second', start_ts, end_ts) // 60 AS duration_min,
    start_soc, end_soc, end_soc - start_soc AS soc_delta"""

VALID_WRITES = """(
    SELECT DISTINCT ON (put_id) * FROM session_log
    WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND isfinite(start_soc) AND isfinite(end_soc))"""


def upsert_sql(writes: str, order: str) -> str:
    """Build a subquery for the latest write per vehicle and start time, with the latest non-null temperatures."""
    return f"""(
    SELECT * REPLACE (last(temp_max IGNORE NULLS) OVER versions AS temp_max,
                      last(temp_min IGNORE NULLS) OVER versions AS temp_min),
           date_diff('second', start_ts, end_ts) AS length_s
    FROM {writes}
    WINDOW versions AS (PARTITION BY vehicle_id, start_ts ORDER BY {order})
    QUALIFY lead(true) OVER versions IS NULL)"""


LOGGED_SESSIONS = upsert_sql(VALID_WRITES, "put_id")


def sign_runs_sql(histories: str) -> str:
    """Build a subquery that adds ``run_no``, numbering each run of consecutive same-sign readings."""
    return f"""(
    SELECT * EXCLUDE (opens), (sum(opens) OVER (PARTITION BY vehicle_id ORDER BY pos))::BIGINT AS run_no
    FROM (SELECT *, (sign <> lag(sign, 1, 0) OVER (PARTITION BY vehicle_id ORDER BY pos))::INT AS opens
          FROM {histories}))"""


def debounce_sql(histories: str, bound: int) -> str:
    """Build a subquery that adds the debounce counter, mode and anchor by recursing over sign runs."""
    return f"""(
    WITH RECURSIVE
    points AS MATERIALIZED {sign_runs_sql(histories)},
    runs AS MATERIALIZED (
        SELECT vehicle_id, run_no, sum(sign)::BIGINT AS net, min(pos) AS anchor_pos
        FROM points GROUP BY ALL),
    entries(vehicle_id, run_no, entry) AS (
        SELECT vehicle_id, run_no, 0::BIGINT FROM runs WHERE run_no = 1
        UNION ALL
        SELECT vehicle_id, run_no + 1, least(greatest(entry + net, -{bound}), {bound})
        FROM entries JOIN runs USING (vehicle_id, run_no)),
    pushed AS (
        SELECT points.*, anchor_pos, entry + sign * (pos - anchor_pos + 1) AS unclamped
        FROM points
        LEFT JOIN runs USING (vehicle_id, run_no) LEFT JOIN entries USING (vehicle_id, run_no))
    SELECT *, least(greatest(unclamped, -{bound}), {bound})::INT AS counter,
           last(CASE WHEN abs(unclamped) > {bound} THEN sign END IGNORE NULLS) OVER so_far AS mode,
           max(CASE WHEN sign = 1 THEN pos END) OVER earlier AS drive_pos
    FROM pushed
    WINDOW so_far AS (PARTITION BY vehicle_id ORDER BY pos),
           earlier AS (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def detect_sessions_sql(histories: str, bound: int, gap_s: int | None = None) -> str:
    """Build a subquery that sessionizes numbered readings. Open sessions have a null ``ended_by``."""
    return f"""(
    WITH
    judged AS MATERIALIZED {debounce_sql(histories, bound)},
    turns AS (
        SELECT * FROM judged
        QUALIFY mode IS DISTINCT FROM lag(mode) OVER (PARTITION BY vehicle_id ORDER BY pos)),
    cuts AS (
        SELECT vehicle_id, pos AS fired_pos, 1 AS step, 'transition' AS kind,
               anchor_pos AS start_pos, anchor_pos AS end_time_pos
        FROM turns
        UNION ALL
        SELECT j.vehicle_id, j.pos, 2, 'parking', j.pos, j.drive_pos
        FROM judged j JOIN judged d ON d.vehicle_id = j.vehicle_id AND d.pos = j.drive_pos
        WHERE j.mode = 1 AND j.sign = 1 AND date_diff('second', d.ts, j.ts) >= {gap_s or "NULL"}
        UNION ALL
        SELECT vehicle_id, max(pos), 3, NULL, max(pos), max(pos) FROM judged GROUP BY vehicle_id),
    spans AS MATERIALIZED (
        SELECT vehicle_id, row_number() OVER w AS session_no, start_pos, fired_pos AS opened_pos,
               lead(start_pos) OVER w AS end_pos, lead(end_time_pos) OVER w AS end_time_pos,
               lead(fired_pos) OVER w AS closed_pos, lead(kind) OVER w AS ended_by
        FROM cuts WINDOW w AS (PARTITION BY vehicle_id ORDER BY fired_pos, step)
        QUALIFY step < 3),
    covered AS (
        SELECT vehicle_id, session_no,
               unnest([start_pos] || range(if(session_no = 1, 1, opened_pos + 1), closed_pos + 1)) AS pos
        FROM spans),
    extremes AS (
        SELECT vehicle_id, session_no, max(temp_max) AS temp_max, min(temp_min) AS temp_min
        FROM covered JOIN judged USING (vehicle_id, pos) GROUP BY ALL)
    SELECT s.vehicle_id, s.session_no, if(a.sign = 1, 'discharge', 'charge') AS session_type,
           a.ts AS start_ts, t.ts AS end_ts, a.soc AS start_soc, z.soc AS end_soc, s.ended_by,
           e.temp_max, e.temp_min, s.start_pos, s.end_pos, s.opened_pos, s.closed_pos
    FROM spans s
    LEFT JOIN extremes e ON e.vehicle_id = s.vehicle_id AND e.session_no = s.session_no
    LEFT JOIN judged a ON a.vehicle_id = s.vehicle_id AND a.pos = s.start_pos
    LEFT JOIN judged z ON z.vehicle_id = s.vehicle_id AND z.pos = s.end_pos
    LEFT JOIN judged t ON t.vehicle_id = s.vehicle_id AND t.pos = s.end_time_pos)"""


def closed_sessions_sql(histories: str, gap_s: int = 1800) -> str:
    """Build a subquery for the closed sessions under the streaming rule."""
    return f"(SELECT * FROM {detect_sessions_sql(histories, 5, gap_s)} WHERE ended_by IS NOT NULL)"


def changed_sessions_sql(old_histories: str, new_histories: str) -> str:
    """Build a query that diffs the batch sessions of two sets of numbered readings by session key."""
    return f"""
SELECT vehicle_id, start_ts,
       CASE WHEN o.end_ts IS NULL THEN 'insert' WHEN n.end_ts IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       o.session_type AS old_session_type, o.end_ts AS old_end_ts,
       o.start_soc AS old_start_soc, o.end_soc AS old_end_soc,
       n.session_type AS new_session_type, n.end_ts AS new_end_ts,
       n.start_soc AS new_start_soc, n.end_soc AS new_end_soc
FROM {upsert_sql(detect_sessions_sql(old_histories, 4), "session_no")} o
FULL JOIN {upsert_sql(detect_sessions_sql(new_histories, 4), "session_no")} n USING (vehicle_id, start_ts)
WHERE (o.session_type, o.end_ts, o.start_soc, o.end_soc)
      IS DISTINCT FROM (n.session_type, n.end_ts, n.start_soc, n.end_soc)"""


def to_double_sql(expr: str, exponent: str = "([eE][+-]?[0-9]+)?") -> str:
    pattern = rf"[+-]?[0-9]+(\.[0-9]+)?{exponent}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def to_int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INT) END"


def to_timestamp_sql(expr: str) -> str:
    pattern = "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-5][0-9]:[0-5][0-9]"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')
        THEN try_strptime({expr}, '%Y/%m/%d %H:%M:%S') END"""


_LINE_TIME = (
    "f[23] || '/' || f[24] || '/' || f[25] || ' ' || string_split(f[21], ' ')[2]"
)


def parse_lines_sql(lines: str) -> str:
    """Build a subquery that parses raw lines into typed readings, with a rejection reason if invalid."""
    return f"""(
    SELECT *, CASE WHEN len(f) < 25 THEN 'fields'
                   WHEN vehicle_id = '' THEN 'id'
                   WHEN ts IS NULL THEN 'time'
                   WHEN current_a IS NULL OR NOT isfinite(current_a) THEN 'current'
                   WHEN soc IS NULL OR NOT isfinite(soc) THEN 'soc' END AS reason,
           CASE WHEN current_a < 0 THEN -1 ELSE 1 END AS sign
    FROM (SELECT *, f[1] AS vehicle_id,
                 {to_timestamp_sql(_LINE_TIME)} AS ts,
                 {to_double_sql("f[3]")} AS current_a, {to_double_sql("f[4]")} AS soc,
                 {to_int_sql("f[13]")} AS temp_max, {to_int_sql("f[16]")} AS temp_min
          FROM (SELECT *, string_split(line_text, ',') AS f FROM {lines})))"""


PARSED_LINES = parse_lines_sql("telemetry_lines")

ACCEPTED_LINES = (
    f"(SELECT * EXCLUDE (f, line_text) FROM {PARSED_LINES} WHERE reason IS NULL)"
)

DELIVERED_HISTORIES = numbered_readings_sql(
    f"""(SELECT * FROM {ACCEPTED_LINES}
         QUALIFY NOT coalesce(ts < max(ts) OVER (PARTITION BY vehicle_id ORDER BY arrived_at
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING), false))""",
    order="ts, arrived_at, current_a, soc, temp_max NULLS FIRST, temp_min NULLS FIRST",
)

BATCH_JOB_SESSIONS = upsert_sql(
    detect_sessions_sql(
        numbered_readings_sql(ACCEPTED_LINES, IN_REPORT_DAYS, "ts, current_a, soc"), 4
    ),
    "session_no",
)
STREAM_JOB_SESSIONS = upsert_sql(closed_sessions_sql(DELIVERED_HISTORIES), "session_no")

CURRENT_ROWS = """(
    SELECT row_key,
           arg_max(cell_value, written_at) FILTER (qualifier = 'ID') AS id_text,
           arg_max(cell_value, written_at) FILTER (qualifier = 'TYPE') AS type_text,
           arg_max(cell_value, written_at) FILTER (qualifier = 'STARTTIME') AS start_time,
           arg_max(cell_value, written_at) FILTER (qualifier = 'ENDTIME') AS end_time,
           arg_max(cell_value, written_at) FILTER (qualifier = 'DURATION') AS duration_text,
           arg_max(cell_value, written_at) FILTER (qualifier = 'STARTSOC') AS start_soc,
           arg_max(cell_value, written_at) FILTER (qualifier = 'ENDSOC') AS end_soc,
           arg_max(cell_value, written_at) FILTER (qualifier = 'DIFFERENCESOC') AS difference_soc,
           arg_max(cell_value, written_at) FILTER (qualifier = 'MAXTEMPERATURE') AS max_temperature,
           arg_max(cell_value, written_at) FILTER (qualifier = 'MINTEMPERATURE') AS min_temperature,
           max(written_at) AS last_written_at, count(*) - count(DISTINCT qualifier) AS superseded_cells
    FROM session_store WHERE family = 'data' GROUP BY row_key)"""
