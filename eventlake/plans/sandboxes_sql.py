"""DuckDB SQL reference queries for the results of the sandbox and clone jobs."""

from eventlake.plans.common_sql import READING_COLUMNS, READINGS_CTE

_MATCHES_CTE = """
matches AS (
    SELECT reading_no, request_id, user_id, asset_number
    FROM (SELECT row_number() OVER () AS reading_no, asset_number, ts FROM sensor_readings)
    JOIN sandbox_deletes USING (asset_number)
    WHERE (from_ts IS NULL OR from_ts <= ts) AND (to_ts IS NULL OR ts < to_ts)
)"""

SANDBOX_CLONE_DELETE_VERIFY = """
SELECT asset_number, count(*) AS source_rows, count(*) AS clone_rows_before,
       count(*) FILTER (asset_number IS DISTINCT FROM '40117') AS clone_rows_after,
       count(*) FILTER (asset_number = '40117') AS removed_rows
FROM sensor_readings GROUP BY asset_number
"""

SANDBOX_DATABASE_NAMES = r"""
SELECT user_id, database_name, regexp_full_match(database_name, '[[:ascii:]]*') AS is_ascii,
       count(*) OVER (
           PARTITION BY translate(database_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       ) AS sharing_users
FROM (SELECT user_id, regexp_replace(user_name, '[^\p{L}\p{N}]+', '_', 'g') AS database_name FROM workspace_users)
"""

SANDBOX_DELETE_IMPACT = f"""
WITH {_MATCHES_CTE}
SELECT user_id, (SELECT count(*) FROM sandbox_deletes own WHERE own.user_id = users.user_id) AS request_count,
       count(DISTINCT reading_no) AS removed_rows, count(DISTINCT asset_number) AS touched_assets,
       (SELECT count(*) FROM sensor_readings) - count(DISTINCT reading_no) AS remaining_rows
FROM workspace_users users LEFT JOIN matches USING (user_id) GROUP BY user_id
"""

CLONE_SHALLOW_SNAPSHOT = f"""
WITH {READINGS_CTE}
SELECT folder_year, folder_month, folder_day, count(*) AS source_rows,
       count(*) FILTER (landed_at < TIMESTAMP '2023-11-01') AS clone_rows,
       count(DISTINCT asset_number) FILTER (landed_at < TIMESTAMP '2023-11-01') AS clone_assets
FROM readings GROUP BY ALL
"""

CLONE_DEEP_BACKUP = f"WITH {READINGS_CTE} SELECT {READING_COLUMNS} FROM readings"

CLONE_DELETE_WHERE = f"""
WITH {READINGS_CTE}
SELECT {READING_COLUMNS} FROM readings
WHERE sensor_value IS NULL OR (isfinite(sensor_value) AND sensor_value >= 0 AND sensor_value < 1)
"""

CLONE_FILE_INVENTORY = f"""
WITH {READINGS_CTE},
files AS (
    SELECT date_trunc('hour', landed_at) AS landed_hour, count(*) AS source_rows,
           count(*) FILTER (asset_number = '09300') AS deleted_rows
    FROM readings GROUP BY 1
)
SELECT landed_hour, source_rows, CASE WHEN deleted_rows = 0 THEN source_rows ELSE 0 END AS borrowed_rows,
       CASE WHEN deleted_rows = 0 THEN 0 ELSE source_rows - deleted_rows END AS owned_rows
FROM files
"""

CLONE_UPDATE_DIFF = f"""
WITH {READINGS_CTE},
source AS (SELECT {READING_COLUMNS} FROM readings),
clone AS (
    SELECT * REPLACE (CASE WHEN sensor_value < 0 THEN NULL ELSE sensor_value END AS sensor_value)
    FROM source WHERE asset_number IS NOT NULL
)
SELECT {READING_COLUMNS},
       count(*) FILTER (in_source) AS source_copies, count(*) FILTER (NOT in_source) AS clone_copies
FROM (SELECT *, true AS in_source FROM source UNION ALL SELECT *, false FROM clone)
GROUP BY ALL HAVING source_copies <> clone_copies
"""

CLONE_DELETE_REQUESTS = f"""
WITH {_MATCHES_CTE},
credited AS (SELECT reading_no, min(request_id) AS request_id FROM matches GROUP BY reading_no)
SELECT request_id, count(reading_no) AS removed_rows,
       CAST((SELECT count(*) FROM sensor_readings) - sum(count(reading_no)) OVER (ORDER BY request_id) AS BIGINT)
           AS remaining_rows
FROM sandbox_deletes LEFT JOIN credited USING (request_id) GROUP BY request_id
"""

CLONE_SQL_BY_NAME = """
SELECT stage, side, count(landed_at) AS row_count, count(*) FILTER (asset_number = '40117') AS asset_rows,
       count(sensor_value) FILTER (side = 'source' OR step < 2 OR NOT sensor_value < 0) AS value_count,
       count(DISTINCT asset_number) AS asset_count
FROM (VALUES ('cloned', 0), ('deleted', 1), ('updated', 2), ('reopened', 3)) AS stages (stage, step)
CROSS JOIN (VALUES ('source'), ('clone')) AS sides (side)
LEFT JOIN sensor_readings ON side = 'source' OR step = 0 OR asset_number IS DISTINCT FROM '40117'
GROUP BY stage, side
"""

SANDBOX_PROMOTE_CHANGES = f"""
WITH {READINGS_CTE}, stored AS (SELECT {READING_COLUMNS} FROM readings)
SELECT * REPLACE (trim(asset_number, ' ') AS asset_number)
FROM stored WHERE landed_at < TIMESTAMP '2023-11-01' AND asset_number IS NOT NULL
UNION ALL
SELECT * FROM stored WHERE landed_at >= TIMESTAMP '2023-11-01'
"""
