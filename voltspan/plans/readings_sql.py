"""DuckDB SQL implementations of the queries over typed readings."""

from voltspan.plans.common_sql import (
    READINGS_WITH_HOLD_TIME,
    HISTORIES,
    IN_REPORT_DAYS,
    READINGS_WITH_LAG,
    USABLE_READINGS,
    numbered_readings_sql,
)
from voltspan.plans.telemetry_sql import completeness_sql

_DISTINCT_HISTORIES = numbered_readings_sql(
    f"(SELECT DISTINCT ON (seq) * FROM {USABLE_READINGS})"
)
_HISTORY_WINDOW = "WINDOW w AS (PARTITION BY vehicle_id ORDER BY pos)"

FILTER_DATE_RANGE = f"SELECT * FROM readings WHERE {IN_REPORT_DAYS}"

CURRENT_DIRECTION = f"SELECT seq, vehicle_id, current_a, sign FROM {USABLE_READINGS}"

FORMAT_EVENT_TIME = (
    "SELECT seq, ts, strftime(ts, '%Y/%m/%d %H:%M:%S') AS time_text FROM readings"
)

COUNT_BY_VEHICLE = """
SELECT vehicle_id, count(*) AS total_rows, count(*) FILTER (ok) AS actual,
       count(*) FILTER (ok AND current_a < 0) AS negative_rows,
       count(*) FILTER (ok AND (temp_max IS NULL OR temp_min IS NULL)) AS no_temp_rows,
       min(ts) FILTER (ok) AS first_ts, max(ts) FILTER (ok) AS last_ts
FROM (SELECT *, ts IS NOT NULL AND isfinite(current_a) AND isfinite(soc) AS ok FROM readings)
WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id"""

LATEST_READING = f"""
SELECT vehicle_id, seq AS last_seq, ts AS last_ts, soc AS last_soc
FROM {HISTORIES} QUALIFY pos = max(pos) OVER (PARTITION BY vehicle_id)"""

VEHICLE_HISTORY = f"""
SELECT vehicle_id, pos, seq, ts, current_a, soc, temp_max, temp_min FROM {HISTORIES}"""

DEDUPE_READINGS = f"""
SELECT vehicle_id, ts, seq, current_a, soc, temp_max, temp_min,
       (sum(copies) OVER same_second)::BIGINT AS copies, count(*) OVER same_second > 1 AS conflicting
FROM (SELECT vehicle_id, ts, current_a, soc, temp_max, temp_min, max(seq) AS seq, count(*) AS copies
      FROM {USABLE_READINGS} GROUP BY ALL)
WINDOW same_second AS (PARTITION BY vehicle_id, ts)
QUALIFY seq = max(seq) OVER same_second"""

RESAMPLE_READINGS = f"""
SELECT vehicle_id, grid_ts, date_diff('second', ts, grid_ts) AS age_s, current_a, soc, temp_max, temp_min
FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, ts) + to_seconds(30 * unnest(range(11))) AS grid_ts
      FROM {HISTORIES})
WHERE age_s BETWEEN 0 AND 299
QUALIFY pos = max(pos) OVER (PARTITION BY vehicle_id, grid_ts)"""

HOURLY_ROLLUP = f"""
SELECT vehicle_id, date_trunc('hour', ts) AS hour_start, count(*) AS reading_count,
       min(current_a) AS min_current_a, max(current_a) AS max_current_a,
       avg(abs(current_a)) AS mean_abs_current_a, arg_min(soc, pos) AS first_soc,
       arg_max(soc, pos) AS last_soc, max(temp_max) AS temp_max, min(temp_min) AS temp_min
FROM {HISTORIES} GROUP BY ALL"""

EXPECTED_SAMPLES = f"""
SELECT period_id, start_date, end_date,
       CASE WHEN start_date <= end_date THEN (end_date - start_date + 1) * 2880 END AS expected,
       count(DISTINCT vehicle_id) AS vehicles, count(vehicle_id) / nullif(vehicles, 0) AS mean_actual
FROM report_periods LEFT JOIN {USABLE_READINGS} ON ts::DATE BETWEEN start_date AND end_date
GROUP BY period_id, start_date, end_date"""

FORMAT_PERCENT = f"SELECT vehicle_id, report FROM ({completeness_sql(USABLE_READINGS)})"

COMPLETENESS_BY_PERIOD = f"""
SELECT period_id, vehicle_id, count(*) AS actual, (end_date - start_date + 1) * 2880 AS expected,
       actual / expected * 100 AS pct
FROM {USABLE_READINGS} JOIN report_periods ON ts::DATE BETWEEN start_date AND end_date
GROUP BY period_id, vehicle_id, start_date, end_date"""

DAILY_COMPLETENESS = f"""
WITH timed AS (
    SELECT vehicle_id, ts::DATE AS reading_date, date_diff('second', ts::DATE, ts) AS second
    FROM {USABLE_READINGS})
SELECT vehicle_id, reading_date, count(*) AS actual, actual / 2880 * 100 AS pct,
       count(DISTINCT second // 30) AS slots, slots / 2880 * 100 AS slot_pct,
       greatest(max(silence), 86400 - max(second)) AS longest_silence_s
FROM (SELECT *, second - lag(second, 1, 0) OVER day AS silence
      FROM timed WINDOW day AS (PARTITION BY vehicle_id, reading_date ORDER BY second))
GROUP BY vehicle_id, reading_date"""

REPORTING_GAPS = f"""
SELECT vehicle_id, lag(ts) OVER w AS gap_start_ts, ts AS gap_end_ts,
       date_diff('second', gap_start_ts, ts) AS gap_s, gap_s // 30 - 1 AS missed,
       soc - lag(soc) OVER w AS soc_delta
FROM {HISTORIES} {_HISTORY_WINDOW} QUALIFY gap_s >= 60"""

SILENT_VEHICLES = f"""
WITH usable AS {USABLE_READINGS},
silent AS (
    (SELECT vehicle_id FROM readings WHERE vehicle_id IS NOT NULL UNION SELECT vehicle_id FROM session_log)
    EXCEPT SELECT vehicle_id FROM usable WHERE {IN_REPORT_DAYS})
SELECT vehicle_id,
       greatest(
           (SELECT max(ts) FROM usable u WHERE u.vehicle_id = s.vehicle_id AND ts < '2015-05-05'),
           (SELECT max(end_ts) FROM session_log l WHERE l.vehicle_id = s.vehicle_id AND end_ts < '2015-05-05')
       ) AS last_seen_ts,
       (SELECT min(ts) FROM usable u WHERE u.vehicle_id = s.vehicle_id AND ts >= '2015-05-08') AS next_seen_ts
FROM silent s"""

LATE_READINGS_REPORT = f"""
SELECT vehicle_id, count(*) AS reading_count, count(*) FILTER (behind_s > 0) AS late_rows,
       count(*) FILTER (behind_s > 3600) AS over_hour_rows, max(nullif(behind_s, 0)) AS max_behind_s,
       median(nullif(behind_s, 0)) AS median_behind_s
FROM {READINGS_WITH_LAG} GROUP BY vehicle_id"""

SOC_JUMPS = f"""
SELECT r.seq, r.vehicle_id, r.ts, r.soc, p.ts AS prev_ts, p.soc AS prev_soc,
       CASE WHEN r.soc NOT BETWEEN 0 AND 100 THEN 'range'
            WHEN date_diff('second', p.ts, r.ts) <= 60 AND abs(r.soc - p.soc) > 5 THEN 'jump' END AS fault
FROM {_DISTINCT_HISTORIES} r
ASOF LEFT JOIN (SELECT * FROM {_DISTINCT_HISTORIES} WHERE soc BETWEEN 0 AND 100) p
    ON p.vehicle_id = r.vehicle_id AND r.pos > p.pos
WHERE fault IS NOT NULL"""

FROZEN_SENSOR_RUNS = f"""
SELECT vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count, current_a, soc
FROM (SELECT *, pos - row_number() OVER (
          PARTITION BY vehicle_id, current_a, soc, temp_max, temp_min ORDER BY pos) AS island
      FROM {_DISTINCT_HISTORIES})
GROUP BY vehicle_id, current_a, soc, temp_max, temp_min, island
HAVING count(*) >= 10 AND current_a <> 0 AND date_diff('second', min(ts), max(ts)) >= 300"""

OVERHEAT_EPISODES = f"""
WITH flagged AS (
    SELECT *,
           coalesce(lag(temp_max) OVER w < 45 OR date_diff('second', lag(ts) OVER w, ts) > 300, true) AS opens
    FROM {HISTORIES} WHERE temp_max <= 100 {_HISTORY_WINDOW})
SELECT vehicle_id, episode_no, min(ts) AS start_ts, max(ts) AS end_ts, max(temp_max) AS peak_temp,
       count(*) AS reading_count, count(*) FILTER (sign = -1) AS negative_rows
FROM (SELECT *, count(*) FILTER (opens) OVER w AS episode_no FROM flagged WHERE temp_max >= 45 {_HISTORY_WINDOW})
GROUP BY ALL"""

TEMPERATURE_SPREAD_RANKING = f"""
SELECT *, rank() OVER (ORDER BY p95_spread DESC) AS rank_no
FROM (SELECT vehicle_id, count(*) AS reading_count, avg(temp_max - temp_min) AS mean_spread,
             list_sort(list(temp_max - temp_min))[(95 * count(*) + 99) // 100] AS p95_spread
      FROM {USABLE_READINGS}
      WHERE temp_min > -40 AND temp_max BETWEEN temp_min AND 100 GROUP BY vehicle_id)"""

SOC_TEMPERATURE_EXPOSURE = f"""
SELECT vehicle_id, least(floor(soc / 10) * 10, 90)::INT AS soc_band,
       (floor(temp_max / 5) * 5)::INT AS temp_band, count(*) AS reading_count,
       sum(held_s)::BIGINT AS held_s
FROM {READINGS_WITH_HOLD_TIME} WHERE soc BETWEEN 0 AND 100 AND temp_max BETWEEN -39 AND 100 GROUP BY ALL"""
