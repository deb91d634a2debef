"""DuckDB SQL implementations of the fleet queries."""

from voltspan.plans.common_sql import LOGGED_SESSIONS

_IS_DRAINING_TRIP = "session_type = 'discharge' AND 0 <= end_soc AND end_soc < start_soc AND start_soc <= 100"

DAILY_VEHICLE_USAGE = f"""
WITH pieces AS (
    SELECT *, date_diff('second', greatest(start_ts, day), least(end_ts, day + INTERVAL 1 DAY)) AS piece_s
    FROM (SELECT *, unnest(range(start_ts::DATE::TIMESTAMP, end_ts, INTERVAL 1 DAY)) AS day
          FROM {LOGGED_SESSIONS} WHERE length_s > 0))
SELECT vehicle_id, day::DATE AS usage_date, session_type, count(*) AS sessions,
       sum(piece_s)::BIGINT AS active_s, sum(abs(end_soc - start_soc) * piece_s / length_s) AS soc_moved
FROM pieces GROUP BY ALL"""

CHARGE_CYCLES = f"""
WITH sessions AS {LOGGED_SESSIONS},
charges AS (
    SELECT vehicle_id, start_ts AS charge_ts, end_soc AS charged_to_soc,
           lead(start_ts) OVER (PARTITION BY vehicle_id ORDER BY start_ts) AS next_charge_ts
    FROM sessions WHERE session_type = 'charge')
SELECT c.*, count(t.start_ts) AS trips, coalesce(sum(length_s), 0)::BIGINT AS trip_s,
       coalesce(sum(start_soc - end_soc), 0) AS soc_used
FROM charges c
LEFT JOIN (SELECT * FROM sessions WHERE session_type = 'discharge') t
    ON t.vehicle_id = c.vehicle_id AND t.start_ts > charge_ts
   AND t.start_ts < coalesce(next_charge_ts, 'infinity')
GROUP BY ALL"""

CONCURRENT_CHARGING = f"""
WITH pieces AS (
    SELECT vehicle_id, hour_start, greatest(start_ts, hour_start) AS since,
           least(end_ts, hour_start + INTERVAL 1 HOUR) AS until
    FROM (SELECT *, unnest(range(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
          FROM {LOGGED_SESSIONS} WHERE session_type = 'charge' AND length_s > 0)),
instants AS (
    SELECT *, date_diff('second', ts, lead(ts) OVER (PARTITION BY hour_start ORDER BY ts)) AS lasts_s
    FROM (SELECT DISTINCT hour_start, unnest([since, until]) AS ts FROM pieces)),
levels AS (
    SELECT hour_start, ts, lasts_s, count(DISTINCT vehicle_id) AS vehicles
    FROM instants JOIN pieces USING (hour_start) WHERE since <= ts AND ts < until GROUP BY ALL)
SELECT hour_start, max(vehicles) AS peak_vehicles, first(ts ORDER BY vehicles DESC, ts) AS peak_ts,
       sum(vehicles * lasts_s)::BIGINT AS vehicle_seconds
FROM levels GROUP BY hour_start"""

WEEKLY_USAGE_PROFILE = f"""
SELECT session_type, isodow(start_ts)::INT AS iso_weekday, hour(start_ts)::INT AS start_hour,
       count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY session_type) AS type_share,
       avg(start_soc) AS mean_start_soc, median(length_s) AS median_s
FROM {LOGGED_SESSIONS} WHERE length_s >= 0 GROUP BY 1, 2, 3"""

FLEET_USAGE_TOTALS = f"""
SELECT coalesce(day, month, 'all') AS period_label, session_type, count(*) AS sessions,
       count(DISTINCT vehicle_id) AS vehicles, sum(length_s // 60)::BIGINT AS total_min,
       sum(abs(end_soc - start_soc)) AS soc_moved
FROM (SELECT *, strftime(start_ts, '%Y-%m') AS month, strftime(start_ts, '%Y-%m-%d') AS day
      FROM {LOGGED_SESSIONS} WHERE length_s >= 0)
GROUP BY session_type, ROLLUP (month, day)"""

OVERLAPPING_SESSIONS = f"""
WITH sessions AS (SELECT * FROM {LOGGED_SESSIONS} WHERE length_s > 0),
heads AS (
    SELECT s.vehicle_id, s.start_ts AS group_start_ts FROM sessions s
    ANTI JOIN sessions e ON e.vehicle_id = s.vehicle_id AND e.start_ts < s.start_ts AND s.start_ts < e.end_ts)
SELECT s.vehicle_id, group_start_ts, max(end_ts) AS group_end_ts, count(*) AS sessions,
       (sum(length_s) - date_diff('second', group_start_ts, max(end_ts)))::BIGINT AS excess_s,
       count(DISTINCT session_type) > 1 AS mixed_types
FROM sessions s ASOF JOIN heads h ON h.vehicle_id = s.vehicle_id AND s.start_ts >= group_start_ts
GROUP BY s.vehicle_id, group_start_ts HAVING count(*) > 1"""

HOTTEST_SESSIONS = f"""
SELECT start_ts::DATE AS start_date, session_type,
       (row_number() OVER (PARTITION BY start_date, session_type
                           ORDER BY temp_max DESC, start_ts, vehicle_id))::INT AS rank_no,
       vehicle_id, start_ts, end_ts, temp_max
FROM {LOGGED_SESSIONS} WHERE temp_max <= 100 QUALIFY rank_no <= 10"""

PARKED_SOC_LOSS = f"""
SELECT vehicle_id, count(*) AS stops, sum(stop_s)::BIGINT AS parked_s,
       sum(end_soc - next_soc) AS soc_lost, soc_lost * 86400 / parked_s AS loss_per_day
FROM (SELECT *, date_diff('second', end_ts, lead(start_ts) OVER w) AS stop_s,
             lead(start_soc) OVER w AS next_soc
      FROM {LOGGED_SESSIONS} WINDOW w AS (PARTITION BY vehicle_id ORDER BY start_ts))
WHERE stop_s BETWEEN 6 * 3600 AND 72 * 3600 AND end_soc <= 100 AND next_soc BETWEEN 0 AND end_soc
GROUP BY vehicle_id"""

EQUIVALENT_FULL_CYCLES = f"""
SELECT *, sum(cycles) OVER (PARTITION BY vehicle_id ORDER BY week_start) AS cumulative_cycles
FROM (SELECT vehicle_id, date_trunc('week', start_ts)::DATE AS week_start,
             sum(start_soc - end_soc) / 100 AS cycles, count(*) FILTER (end_soc < 20) AS deep_discharges
      FROM {LOGGED_SESSIONS} WHERE {_IS_DRAINING_TRIP} GROUP BY ALL)"""

DRAIN_RATE_TREND = f"""
SELECT vehicle_id, count(*) AS trips, avg(rate) AS mean_rate,
       regr_slope(rate, epoch(start_ts) / 86400) AS slope_per_day
FROM (SELECT *, (start_soc - end_soc) / (length_s / 3600) AS rate
      FROM {LOGGED_SESSIONS} WHERE {_IS_DRAINING_TRIP} AND length_s >= 600)
GROUP BY vehicle_id HAVING count(*) >= 10"""

LOW_SOC_RISK = f"""
WITH RECURSIVE
moves AS MATERIALIZED (
    SELECT *, (sum(n) OVER (PARTITION BY vehicle_id, source))::BIGINT AS sessions
    FROM (SELECT vehicle_id, least(floor(start_soc / 10) * 10, 90)::INT AS source,
                 least(floor(end_soc / 10) * 10, 90)::INT AS target, count(*) AS n
          FROM {LOGGED_SESSIONS}
          WHERE start_soc BETWEEN 10 AND 100 AND end_soc BETWEEN 0 AND 100 GROUP BY ALL)),
walks(vehicle_id, soc_band, sessions, step, band, chance) AS (
    SELECT vehicle_id, source, sessions, 1, target, n / sessions FROM moves
    UNION ALL
    SELECT w.vehicle_id, soc_band, w.sessions, step + 1, target, sum(chance * n / m.sessions)
    FROM walks w JOIN moves m ON m.vehicle_id = w.vehicle_id AND source = band
    WHERE step < 20 GROUP BY ALL)
SELECT vehicle_id, soc_band, sessions, sum(if(band = 0, chance, 0)) AS risk FROM walks GROUP BY ALL"""

VEHICLE_TIMELINE = f"""
WITH sessions AS MATERIALIZED (SELECT * FROM {LOGGED_SESSIONS} WHERE length_s > 0),
moments AS (SELECT DISTINCT vehicle_id, unnest([start_ts, end_ts]) AS since FROM sessions),
steps AS (SELECT *, lead(since) OVER (PARTITION BY vehicle_id ORDER BY since) AS till FROM moments),
owned AS (
    SELECT p.vehicle_id, since, till, max(start_ts) AS owner,
           coalesce(arg_max(session_type, start_ts), 'idle') AS state
    FROM steps p
    LEFT JOIN sessions s ON s.vehicle_id = p.vehicle_id AND start_ts <= since AND since < end_ts
    WHERE till IS NOT NULL GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY since)
              - row_number() OVER (PARTITION BY vehicle_id, owner ORDER BY since) AS island
    FROM owned)
SELECT vehicle_id, min(since) AS from_ts, max(till) AS to_ts, date_diff('second', from_ts, to_ts) AS length_s,
       state, owner AS session_start_ts
FROM islands GROUP BY vehicle_id, owner, state, island"""
