"""DuckDB reference queries for the fleet jobs, with exact results for the approximate jobs."""

from eventlake.plans.common_sql import READINGS_CTE

EXACT_ACTIVE_ASSETS = f"""
WITH {READINGS_CTE},
active AS (
    SELECT event_day, asset_number, count(*) AS readings
    FROM readings WHERE asset_number IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
)
SELECT event_day, CAST(sum(readings) AS BIGINT) AS reading_count, count(*) AS daily_assets,
       (SELECT count(DISTINCT asset_number) FROM active past WHERE today.event_day - past.event_day BETWEEN 0 AND 6)
           AS weekly_assets
FROM active today GROUP BY event_day
"""

APPROX_HEAVY_ASSETS = """
SELECT folder_year, folder_month, folder_day, asset_number,
       CAST(sum(count(*)) OVER (PARTITION BY folder_year, folder_month, folder_day) AS BIGINT) AS day_rows,
       count(*) AS estimated_rows
FROM sensor_readings WHERE asset_number IS NOT NULL GROUP BY 1, 2, 3, 4
QUALIFY estimated_rows * 20 >= day_rows
"""

ASSET_LINK_GROUPS = """
WITH RECURSIVE mentions AS (
    SELECT DISTINCT asset_number,
           unnest([asset_number] || regexp_extract_all(coalesce(description, ''), '[aA][sS]{2}[eE][tT]: ([0-9]+)', 1))
               AS named
    FROM sensor_readings WHERE asset_number IS NOT NULL
),
links (here, there) AS (SELECT * FROM mentions UNION SELECT named, asset_number FROM mentions),
reach (asset_number, here) AS (
    SELECT here, here FROM links UNION SELECT asset_number, there FROM reach JOIN links USING (here)
)
SELECT asset_number, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY asset_number
"""

_FORECAST_ASSETS_CTE = """
forecast_assets AS (
    SELECT asset_number, avg(sensor_value) AS training_mean FROM in_range
    WHERE greatest(moment, landed_at) < TIMESTAMP '2023-11-04' GROUP BY asset_number HAVING count(*) >= 100
)"""

# The baseline the forecast must outperform, and the actuals used to evaluate it.
TRAINING_MEANS = (
    f"WITH {READINGS_CTE}, {_FORECAST_ASSETS_CTE} SELECT * FROM forecast_assets"
)

FORECAST_ACTUALS = f"""
WITH {READINGS_CTE}, {_FORECAST_ASSETS_CTE}
SELECT asset_number, event_hour AS forecast_hour, avg(sensor_value) AS actual_value
FROM in_range SEMI JOIN forecast_assets USING (asset_number)
WHERE event_day IN (DATE '2023-11-04', DATE '2023-11-05') GROUP BY ALL
"""
