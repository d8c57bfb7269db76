"""DuckDB SQL reference queries for the final tables of the streaming jobs."""

from eventlake.plans.common_sql import CHANGES_CTE, READING_COLUMNS, READINGS_CTE

STREAM_ROUTE_LATE_ROWS = f"""
WITH {READINGS_CTE}
SELECT CASE WHEN asset_number IS NULL OR isfinite(sensor_value) IS NOT TRUE OR moment IS NULL THEN 'rejected'
            WHEN (year(moment), month(moment), day(moment)) < (folder_year, folder_month, folder_day) THEN 'late'
            ELSE 'current' END AS route,
       {READING_COLUMNS}
FROM readings
"""

STREAM_DEDUP_READINGS = (
    "SELECT DISTINCT asset_number, ts, sensor_value, description FROM sensor_readings"
)

STREAM_BASELINE_ALERTS = f"""
WITH {READINGS_CTE},
baselines AS (
    SELECT asset_number, avg(sensor_value) AS baseline_mean, stddev_samp(sensor_value) AS baseline_stddev
    FROM usable WHERE landed_at < TIMESTAMP '2023-10-30'
    GROUP BY asset_number HAVING count(*) >= 30 AND count(DISTINCT sensor_value) > 1
)
SELECT asset_number, ts, sensor_value, baseline_mean, baseline_stddev,
       (sensor_value - baseline_mean) / baseline_stddev AS z_score
FROM usable JOIN baselines USING (asset_number) WHERE landed_at >= TIMESTAMP '2023-10-30' AND abs(z_score) > 3
"""

STREAM_HOURLY_AVERAGE_UPSERT = f"""
WITH {READINGS_CTE}
SELECT asset_number, event_hour AS event_date_hour, count(*) AS reading_count, avg(sensor_value) AS average_value
FROM usable GROUP BY ALL
"""

STREAM_CLOSED_WINDOW_AVERAGE = f"""
WITH {READINGS_CTE},
windows AS (
    SELECT *, event_hour + to_minutes(minute(moment) // 15 * 15 - unnest([0, 15, 30, 45])) AS window_start
    FROM usable
)
SELECT window_start, count(*) FILTER (in_time) AS reading_count, avg(sensor_value) FILTER (in_time) AS avg_value,
       max(sensor_value) FILTER (in_time) AS max_value, count(*) FILTER (NOT in_time) AS late_count
FROM (SELECT *, landed_at < window_start + INTERVAL 3 HOUR AS in_time FROM windows) GROUP BY window_start
"""

STREAM_ASSET_LATEST_STATE = f"""
WITH {READINGS_CTE}
SELECT asset_number, max(ts) AS last_ts,
       first(sensor_value ORDER BY ts DESC, landed_at DESC, sensor_value DESC) AS last_reading,
       any_value(description ORDER BY ts DESC, landed_at DESC, description DESC) AS last_note,
       count(*) AS reading_count
FROM measured WHERE ts <= landed_ts GROUP BY asset_number
"""

STREAM_OVERLOAD_EPISODES = f"""
WITH {READINGS_CTE},
overloads AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY asset_number ORDER BY ts) > 1800 AS begins
    FROM usable WHERE sensor_value > 0.9
)
SELECT asset_number, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count,
       max(sensor_value) AS peak_value
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY asset_number ORDER BY ts) AS episode FROM overloads)
GROUP BY asset_number, episode
"""

STREAM_ALARM_COMMENT_MATCH = f"""
WITH {READINGS_CTE},
alarms AS (SELECT DISTINCT asset_number, ts AS alarm_ts FROM usable WHERE sensor_value < 0 OR sensor_value >= 1),
notes AS (SELECT * FROM readings WHERE description IS NOT NULL AND moment IS NOT NULL)
SELECT alarms.asset_number, alarm_ts, min(ts) AS note_ts, first(description ORDER BY ts, description) AS note
FROM alarms LEFT JOIN notes ON notes.asset_number = alarms.asset_number AND ts BETWEEN alarm_ts + 1 AND alarm_ts + 3600
GROUP BY ALL
"""

STREAM_PROPERTY_CHANGE_HISTORY = f"""
WITH {CHANGES_CTE}
SELECT change_id, id, CAST(row_number() OVER versions AS INTEGER) AS version_no, record_status, price_paid,
       published_at AS valid_from, lead(published_at) OVER versions AS valid_to,
       valid_to IS NULL AND record_status <> 'D' AS is_current
FROM changes WINDOW versions AS (PARTITION BY id ORDER BY published_at, change_id)
"""
