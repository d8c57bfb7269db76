"""DuckDB reference queries for the ingestion jobs."""

from eventlake.plans.common_sql import EVENT_COLUMNS, LANDED_CTE, READINGS_CTE

INGEST_LANDING_DAILY_REPORT = f"""
WITH {LANDED_CTE}
SELECT asset_number, CAST(moment AS DATE) AS event_day, avg(sensor_value) AS avg_value FROM landed GROUP BY ALL
"""

INGEST_RESUME_AFTER_STOP = f"WITH {LANDED_CTE} SELECT {EVENT_COLUMNS} FROM landed"

INGEST_RESET_AND_REPLAY = f"""
WITH {LANDED_CTE}
SELECT folder_year AS ingest_year, folder_month AS ingest_month, folder_day AS ingest_day,
       count(*) AS rows_first_run, CAST(0 AS BIGINT) AS rows_after_reset, count(*) AS rows_after_replay
FROM landed GROUP BY 1, 2, 3
"""

INGEST_REBUILD_AND_SWITCH = f"""
WITH {LANDED_CTE}
SELECT asset_number, count(*) FILTER (landed_at < TIMESTAMP '2023-11-01') AS old_rows,
       count(*) FILTER (landed_at < TIMESTAMP '2023-11-03') AS rebuilt_rows, count(*) AS final_rows
FROM landed GROUP BY asset_number
"""

INGEST_CLONE_WHAT_IF = f"""
WITH {LANDED_CTE}
SELECT CAST(moment AS DATE) AS event_day,
       count(*) AS source_rows, count(*) FILTER (asset_number IS DISTINCT FROM '40117') AS clone_rows,
       avg(sensor_value) AS source_avg,
       avg(sensor_value) FILTER (asset_number IS DISTINCT FROM '40117') AS clone_avg
FROM landed GROUP BY 1
"""

STREAM_LIVE_TABLE_READS = f"""
WITH {LANDED_CTE},
days AS (SELECT DISTINCT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day FROM landing_files)
SELECT landed_day, count(csv_line) AS row_count, count(DISTINCT asset_number) AS asset_count,
       max(asset_number) AS greatest_asset
FROM days LEFT JOIN landed ON CAST(landed_at AS DATE) <= landed_day
GROUP BY landed_day
"""

LANDING_BACKFILL_DAY = f"""
WITH {LANDED_CTE}
SELECT file_path, asset_number, ts, sensor_value, description, folder_year, folder_month, folder_day
FROM landed WHERE landed_at < TIMESTAMP '2023-11-02' OR file_path LIKE 'year=2023/month=11/day=01/%'
"""

EXPORT_INGEST_ROUND_TRIP = f"""
WITH {READINGS_CTE}
SELECT event_hour AS file_hour,
       strftime(event_hour, 'year=%Y/month=%m/day=%d/events-%Y%m%d_%H0000.csv') AS file_path,
       count(*) AS source_rows, count(*) AS table_rows, CAST(0 AS BIGINT) AS differing_rows,
       count(DISTINCT nullif(asset_number, '')) AS asset_count,
       coalesce(date_diff('hour', lag(event_hour) OVER (ORDER BY event_hour), event_hour) - 1, 0)
           AS missing_hours_before
FROM readings WHERE event_hour IS NOT NULL GROUP BY event_hour
"""

LAKE_ZONES_CURATION = f"""
WITH {LANDED_CTE},
sent AS (
    SELECT asset_number, moment, sensor_value, count(*) AS times
    FROM landed WHERE asset_number IS NOT NULL AND isfinite(sensor_value) AND moment IS NOT NULL GROUP BY ALL
)
SELECT asset_number, CAST(moment AS DATE) AS event_day, count(*) AS reading_count,
       CAST(sum(times - 1) AS BIGINT) AS repeat_count, avg(sensor_value) AS avg_value
FROM sent GROUP BY ALL
"""

# The ingestion ledger excluding batch IDs, which depend on file discovery order.
ROWS_PER_LANDED_FILE = f"WITH {LANDED_CTE} SELECT file_path, count(*) AS loaded_rows FROM data_lines GROUP BY 1"
