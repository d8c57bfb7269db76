"""DuckDB reference queries for the event table jobs."""

from eventlake.plans.common_sql import EVENT_COLUMNS, READINGS_CTE

_MAX_ASSET_CTE = """
greatest_rows AS (
    SELECT * FROM readings
    WHERE asset_number = (SELECT max(asset_number) FROM readings)
       OR asset_id = (SELECT asset_id FROM readings ORDER BY asset_number DESC NULLS LAST LIMIT 1)
)"""

CLEAN_EVENTS_TABLE = f"WITH {READINGS_CTE} SELECT {EVENT_COLUMNS} FROM readings"

DAILY_ASSET_AVERAGE = f"""
WITH {READINGS_CTE} SELECT asset_number, event_day, avg(sensor_value) AS avg_value FROM readings GROUP BY ALL
"""

GREATEST_ASSET_EVENTS = (
    f"WITH {READINGS_CTE}, {_MAX_ASSET_CTE} SELECT {EVENT_COLUMNS} FROM greatest_rows"
)

GREATEST_ASSET_HOURLY_AVERAGE = f"""
WITH {READINGS_CTE}, {_MAX_ASSET_CTE}
SELECT asset_number, event_hour AS event_date_hour, avg(sensor_value) AS average_value
FROM greatest_rows GROUP BY ALL
"""

ASSET_LOOKUP = f"""
WITH {READINGS_CTE}
SELECT asset_number, ts, sensor_value, description, asset_number = '40117' AS text_match
FROM readings WHERE asset_id = 40117
"""

ASSET_SPELLING_VARIANTS = f"""
WITH {READINGS_CTE}
SELECT asset_number, asset_id, count(*) AS row_count,
       first_value(asset_number) OVER (PARTITION BY asset_id ORDER BY count(*) DESC, asset_number) AS main_spelling,
       count(*) / sum(count(*)) OVER (PARTITION BY asset_id) AS row_share
FROM readings WHERE asset_id IS NOT NULL GROUP BY asset_number, asset_id
QUALIFY count(*) OVER (PARTITION BY asset_id) > 1
"""

EVENT_TABLE_PROFILE = f"""
WITH {READINGS_CTE}
SELECT count(*) AS row_count, count(DISTINCT asset_number) AS asset_count, max(asset_number) AS greatest_asset,
       max(asset_id) AS greatest_number, count(*) - count(asset_number) AS null_assets,
       count(*) - count(ts) AS null_times, count(*) - count(sensor_value) AS null_values,
       count(description) AS described_rows, min(ts) AS min_ts, max(ts) AS max_ts
FROM readings
"""

EVENT_TIMESTAMP_REPAIR = f"""
WITH {READINGS_CTE}
SELECT asset_number, ts, sensor_value, landed_at,
       CASE WHEN ts IS NULL THEN 'missing'
            WHEN ts // 1000 BETWEEN landed_ts - 30 * 86400 AND landed_ts THEN 'milliseconds'
            WHEN ts > landed_ts THEN 'future' ELSE 'stale' END AS fault,
       CASE WHEN fault = 'milliseconds' THEN ts // 1000 END AS repaired_ts
FROM readings WHERE (ts BETWEEN landed_ts - 30 * 86400 AND landed_ts) IS NOT TRUE
"""

# The compaction report excluding file counts, which depend on data volume and cluster size.
EVENTS_PER_DATE_KEY = f"""
WITH {READINGS_CTE}
SELECT date_key, count(*) AS row_count, count(DISTINCT asset_number) AS asset_count, min(event_ts) AS min_ts,
       max(event_ts) AS max_ts, count(DISTINCT (ingest_year, ingest_month, ingest_day)) AS folder_dates
FROM (SELECT {EVENT_COLUMNS} FROM readings) GROUP BY date_key
"""

EVENT_RETENTION_ARCHIVE = """
SELECT asset_number, count(*) FILTER (ts >= 1698019200 OR ts IS NULL) AS live_rows,
       count(*) FILTER (ts < 1698019200) AS archived_rows,
       min(ts) FILTER (ts >= 1698019200) AS oldest_live_ts, max(ts) FILTER (ts < 1698019200) AS newest_archived_ts
FROM sensor_readings GROUP BY asset_number
"""

EVENT_UPSERT_LATEST = f"""
WITH {READINGS_CTE}
SELECT asset_number, ts, sensor_value, description, landed_at
FROM readings WHERE asset_number IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asset_number, ts
    ORDER BY landed_at DESC, sensor_value DESC NULLS LAST, description DESC NULLS LAST
) = 1
"""

DAILY_AVERAGE_INCREMENTAL_MERGE = f"""
WITH {READINGS_CTE}
SELECT asset_number, event_day, count(*) AS reading_count, avg(sensor_value) AS avg_value,
       avg(sensor_value) FILTER (is_first) AS previous_avg,
       CASE WHEN bool_and(is_first) THEN 'kept' WHEN bool_or(is_first) THEN 'updated' ELSE 'inserted' END
           AS merge_action
FROM (SELECT *, landed_at < TIMESTAMP '2023-11-01' AS is_first FROM usable) GROUP BY asset_number, event_day
"""
