"""DuckDB reference queries for the asset health jobs."""

from eventlake.plans.common_sql import READINGS_CTE

_PLAUSIBLE_TS_FILTER = "ts BETWEEN landed_ts - 30 * 86400 AND landed_ts"

ASSET_OUTAGES = f"""
WITH {READINGS_CTE},
steps AS (
    SELECT asset_number, lag(ts) OVER (PARTITION BY asset_number ORDER BY ts) AS last_seen_ts, ts AS resumed_ts
    FROM readings WHERE asset_number IS NOT NULL AND {_PLAUSIBLE_TS_FILTER}
)
SELECT *, resumed_ts - last_seen_ts AS silent_seconds,
       CAST(row_number() OVER (PARTITION BY asset_number ORDER BY resumed_ts) AS INTEGER) AS outage_no
FROM steps WHERE resumed_ts - last_seen_ts > 14400
"""

ASSET_STUCK_RUNS = f"""
WITH {READINGS_CTE},
points AS (
    SELECT *, row_number() OVER (PARTITION BY asset_number ORDER BY ts, sensor_value)
              - row_number() OVER (PARTITION BY asset_number, sensor_value ORDER BY ts) AS run
    FROM (SELECT DISTINCT asset_number, ts, sensor_value FROM usable)
)
SELECT asset_number, min(ts) AS start_ts, max(ts) AS end_ts, sensor_value AS stuck_value, count(*) AS point_count
FROM points GROUP BY asset_number, sensor_value, run HAVING count(*) >= 5
"""

ASSET_DRIFT_TREND = f"""
WITH {READINGS_CTE},
aged AS (
    SELECT asset_number, sensor_value AS y, (ts - min(ts) OVER (PARTITION BY asset_number)) / 86400 AS x
    FROM in_range WHERE {_PLAUSIBLE_TS_FILTER}
)
SELECT asset_number, count(*) AS reading_count, regr_intercept(y, x) AS start_level,
       regr_slope(y, x) AS slope_per_day, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM aged GROUP BY asset_number HAVING count(DISTINCT x) >= 10
"""

ASSET_LEVEL_SHIFT = f"""
WITH {READINGS_CTE},
days AS (SELECT asset_number, event_day, avg(sensor_value) AS mean FROM in_range GROUP BY ALL),
splits AS (
    SELECT asset_number, count(*) OVER earlier + count(*) OVER later AS day_count, event_day AS shift_day,
           avg(mean) OVER earlier AS mean_before, avg(mean) OVER later AS mean_after,
           count(*) OVER earlier * var_pop(mean) OVER earlier + count(*) OVER later * var_pop(mean) OVER later AS cost
    FROM days
    WINDOW earlier AS (PARTITION BY asset_number ORDER BY event_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY asset_number ORDER BY event_day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 3 AND count(*) OVER later >= 3
)
SELECT DISTINCT ON (asset_number) * EXCLUDE (cost)
FROM (SELECT * FROM splits QUALIFY cost <= min(cost) OVER (PARTITION BY asset_number) + 1e-12)
ORDER BY asset_number, shift_day
"""

ASSET_ROBUST_OUTLIERS = f"""
WITH {READINGS_CTE},
centred AS (SELECT *, median(sensor_value) OVER (PARTITION BY asset_number) AS median_value FROM usable),
scaled AS (SELECT *, median(abs(sensor_value - median_value)) OVER (PARTITION BY asset_number) AS mad FROM centred)
SELECT asset_number, ts, sensor_value, median_value, mad, 0.6745 * (sensor_value - median_value) / mad AS score
FROM scaled WHERE mad > 0 AND abs(score) > 3.5
"""

ASSET_CLIPPED_BASELINE = f"""
WITH RECURSIVE {READINGS_CTE},
clipping AS (
    SELECT asset_number, count(*) AS reading_count, list(sensor_value) AS kept, 0 AS passes
    FROM measured GROUP BY asset_number
    UNION ALL
    SELECT asset_number, reading_count, fewer, passes + 1
    FROM (
        SELECT *, list_filter(kept, lambda value: abs(value - mean) <= 3 * spread) AS fewer
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM clipping)
    )
    WHERE passes < 20 AND list_min(kept) < list_max(kept) AND len(fewer) < len(kept)
)
SELECT asset_number, reading_count, len(kept) AS kept_count, passes AS rounds, list_avg(kept) AS baseline_mean,
       coalesce(list_stddev_samp(kept), 0) AS baseline_stddev
FROM clipping QUALIFY passes = max(passes) OVER (PARTITION BY asset_number)
"""
