"""DuckDB reference queries for the asset time series jobs."""

from eventlake.plans.common_sql import READINGS_CTE

_POINTS_CTE = "points AS (SELECT asset_number, ts, avg(sensor_value) AS point_value FROM usable GROUP BY ALL)"

_HOURS_CTE = """
hours AS (SELECT asset_number, event_hour, count(*) AS readings, avg(sensor_value) AS mean FROM usable GROUP BY ALL)"""

DAILY_AVERAGE_LOCAL_TIME = f"""
WITH {READINGS_CTE}
SELECT asset_number, local_day, CAST(strftime(local_day, '%Y%m%d') AS INTEGER) AS date_key,
       count(*) AS reading_count, count(*) FILTER (event_day <> local_day) AS shifted_count,
       avg(sensor_value) AS avg_value
FROM (SELECT *, CAST(to_timestamp(ts) AT TIME ZONE 'America/New_York' AS DATE) AS local_day FROM usable)
GROUP BY asset_number, local_day
"""

ASSET_TIME_ROLLUP = f"""
WITH {READINGS_CTE},
grains AS (
    SELECT 'hour' AS grain, asset_number, event_hour AS period_start, sensor_value FROM usable
    UNION ALL SELECT 'day', asset_number, event_day, sensor_value FROM usable
    UNION ALL SELECT 'asset', asset_number, NULL, sensor_value FROM usable
    UNION ALL SELECT 'fleet', NULL, NULL, sensor_value FROM usable
)
SELECT grain, asset_number, period_start, count(*) AS reading_count, avg(sensor_value) AS avg_value,
       min(sensor_value) AS min_value, max(sensor_value) AS max_value
FROM grains GROUP BY ALL
"""

ASSET_CHART_ENVELOPE = f"""
WITH {READINGS_CTE}
SELECT asset_number, event_day + to_hours(hour(moment) // 6 * 6) AS period_start,
       min(ts) AS first_ts, first(sensor_value ORDER BY ts, sensor_value) AS first_reading,
       max(ts) AS last_ts, last(sensor_value ORDER BY ts, sensor_value) AS last_reading,
       first(ts ORDER BY sensor_value, ts) AS low_ts, min(sensor_value) AS low_reading,
       first(ts ORDER BY sensor_value DESC, ts) AS high_ts, max(sensor_value) AS high_reading
FROM usable GROUP BY 1, 2
"""

DAILY_TOP_MOVERS = f"""
WITH {READINGS_CTE},
days AS (SELECT asset_number, event_day, avg(sensor_value) AS mean FROM usable GROUP BY ALL HAVING count(*) >= 5)
SELECT today.event_day,
       CAST(row_number() OVER (
           PARTITION BY today.event_day ORDER BY round(abs(today.mean - earlier.mean), 9) DESC, today.asset_number
       ) AS INTEGER) AS place,
       today.asset_number, today.mean AS avg_value, earlier.mean AS previous_avg
FROM days today
JOIN days earlier ON earlier.asset_number = today.asset_number AND earlier.event_day = today.event_day - 1
QUALIFY place <= 10
"""

ASSET_FLEET_CORRELATION = f"""
WITH {READINGS_CTE}, {_HOURS_CTE},
compared AS (
    SELECT own.asset_number, own.mean AS x, avg(other.mean) AS y
    FROM hours own JOIN hours other ON other.event_hour = own.event_hour AND other.asset_number <> own.asset_number
    GROUP BY own.asset_number, own.event_hour, own.mean
)
SELECT asset_number, count(*) AS hour_count,
       CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END AS correlation
FROM compared GROUP BY asset_number HAVING count(*) >= 24
"""

ASSET_HOURLY_GAP_FILL = f"""
WITH {READINGS_CTE}, {_HOURS_CTE},
gaps AS (
    SELECT *, date_diff('hour', event_hour, lead(event_hour) OVER series) AS steps, lead(mean) OVER series AS next_mean
    FROM hours WINDOW series AS (PARTITION BY asset_number ORDER BY event_hour) QUALIFY steps <= 25
)
SELECT asset_number, event_hour, readings AS reading_count, mean AS hourly_value FROM hours
UNION ALL
SELECT asset_number, event_hour + to_hours(step), 0, mean + (next_mean - mean) * step / steps
FROM (SELECT *, unnest(range(1, steps)) AS step FROM gaps)
"""

ASSET_ROLLING_AVERAGE = f"""
WITH {READINGS_CTE}
SELECT DISTINCT ON (asset_number, ts) asset_number, ts, count(*) OVER past_hour AS window_count,
       avg(sensor_value) OVER past_hour AS window_avg, max(sensor_value) OVER past_hour AS window_max
FROM usable WINDOW past_hour AS (PARTITION BY asset_number ORDER BY ts RANGE 3599 PRECEDING)
"""

ASSET_TIME_WEIGHTED_AVERAGE = f"""
WITH {READINGS_CTE}, {_POINTS_CTE},
holds AS (SELECT *, least(lead(ts) OVER (PARTITION BY asset_number ORDER BY ts), ts + 3600) AS until FROM points),
parts AS (
    SELECT *, least(until, (day_no + 1) * 86400) - greatest(ts, day_no * 86400) AS held
    FROM (SELECT *, CAST(floor(ts / 86400) AS BIGINT) + unnest([0, 1]) AS day_no FROM holds)
)
SELECT asset_number, DATE '1970-01-01' + CAST(day_no AS INTEGER) AS event_day,
       CAST(sum(held) AS BIGINT) AS covered_seconds, sum(held * point_value) / sum(held) AS weighted_avg
FROM parts WHERE held > 0 GROUP BY 1, 2
"""

# Unrolled recurrence: each level is the sum of the decayed contributions up to that point. Contributions older than
# 60 half-lives are below double precision, so the sum only covers the current and previous 60-hour blocks.
ASSET_SMOOTHED_LEVEL = f"""
WITH {READINGS_CTE}, {_POINTS_CTE},
added AS (
    SELECT *, CAST(floor(ts / 216000) AS BIGINT) AS own_span,
           point_value * (1 - coalesce(0.5 ** ((ts - lag(ts) OVER (PARTITION BY asset_number ORDER BY ts)) / 3600), 0))
               AS addition
    FROM points
),
spans AS (
    SELECT *, 2 ** (ts / 3600 - span * 60) AS growth FROM (SELECT *, own_span + unnest([0, 1]) AS span FROM added)
)
SELECT asset_number, ts, point_value,
       sum(addition * growth) OVER (PARTITION BY asset_number, span ORDER BY ts) / growth AS smoothed_value
FROM spans QUALIFY span = own_span
"""

COMMENT_BEFORE_AFTER = f"""
WITH {READINGS_CTE},
dated AS (
    SELECT *, CASE WHEN isfinite(sensor_value) THEN sensor_value END AS finite
    FROM readings WHERE asset_number IS NOT NULL AND moment IS NOT NULL
)
SELECT DISTINCT ON (asset_number, ts, description) asset_number, ts, description,
       count(finite) OVER hour_before AS before_count, avg(finite) OVER hour_before AS before_avg,
       count(finite) OVER hour_after AS after_count, avg(finite) OVER hour_after AS after_avg
FROM dated
WINDOW hour_before AS (PARTITION BY asset_number ORDER BY ts RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
       hour_after AS (PARTITION BY asset_number ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND 3600 FOLLOWING)
QUALIFY trim(description, ' ') <> ''
"""
