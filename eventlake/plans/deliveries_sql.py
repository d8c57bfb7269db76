"""DuckDB reference queries for the delivery jobs."""

from eventlake.plans.common_sql import LANDED_CTE, READINGS_CTE

_FILES_CTE = """
files AS (
    SELECT *, strptime(regexp_extract(file_path, '[0-9]{8}_[0-9]{6}'), '%Y%m%d_%H%M%S') AS file_hour,
           CAST(epoch(file_hour) AS BIGINT) AS start_ts, regexp_extract(file_path, '-(s[0-9]+)', 1) AS sender
    FROM landing_files
)"""

LANDING_QUARANTINE = rf"""
WITH {LANDED_CTE}
SELECT file_path, line_no,
       CASE WHEN len(fields) <> 4 THEN 'field_count'
            WHEN asset_number IS NULL THEN 'no_asset'
            WHEN moment IS NULL THEN 'bad_ts'
            WHEN (regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(sensor_value)) IS NOT TRUE THEN 'bad_value' END AS reason,
       csv_line
FROM landed WHERE reason IS NOT NULL
"""

LANDING_FILE_AUDIT = f"""
WITH {LANDED_CTE}, {_FILES_CTE},
counts AS (
    SELECT file_path, count(csv_line) AS data_lines, count(csv_line) - count(ts) AS untimed_lines,
           count(*) FILTER (ts < start_ts OR ts >= start_ts + 3600) AS outside_lines
    FROM files LEFT JOIN landed USING (file_path) GROUP BY file_path
)
SELECT file_path, file_hour, CAST(floor(epoch(landed_at)) AS BIGINT) - start_ts - 3600 AS delay_seconds,
       file_path IN (SELECT file_path FROM file_lines WHERE is_header AND csv_line = 'asset,ts,value,comments')
           AS header_ok,
       ends_with(csv_text, chr(10)) AS ends_cleanly, data_lines, untimed_lines, outside_lines
FROM files JOIN counts USING (file_path)
"""

LANDING_MISSING_HOURS = f"""
WITH {_FILES_CTE},
owed AS (
    SELECT sender, unnest((SELECT generate_series(min(file_hour), max(file_hour), INTERVAL 1 HOUR) FROM files))
               AS file_hour
    FROM (SELECT DISTINCT sender FROM files)
),
missing AS (
    SELECT *, epoch(file_hour) - 3600 * row_number() OVER (PARTITION BY sender ORDER BY file_hour) AS run
    FROM owed ANTI JOIN files USING (sender, file_hour)
)
SELECT sender, min(file_hour) AS first_hour, max(file_hour) AS last_hour, count(*) AS missing_hours
FROM missing GROUP BY sender, run
"""

LANDING_RESENT_FILES = f"""
WITH {LANDED_CTE}
SELECT file_path, first_value(file_path) OVER copies AS original_path,
       CAST(row_number() OVER copies - 1 AS INTEGER) AS copy_no, data_lines
FROM landing_files JOIN (SELECT file_path, count(*) AS data_lines FROM data_lines GROUP BY 1) USING (file_path)
WINDOW copies AS (PARTITION BY csv_text ORDER BY landed_at, file_path)
QUALIFY copy_no > 0
"""

LANDING_SENDER_SCORECARD = f"""
WITH audited AS (SELECT *, regexp_extract(file_path, '-(s[0-9]+)', 1) AS sender FROM ({LANDING_FILE_AUDIT})),
resent AS ({LANDING_RESENT_FILES}),
gaps AS ({LANDING_MISSING_HOURS})
SELECT sender, count(*) AS files, count(*) FILTER (delay_seconds > 3600) AS late_files,
       count(*) FILTER (NOT header_ok OR NOT ends_cleanly) AS damaged_files,
       CAST(sum(audited.data_lines) AS BIGINT) AS data_lines,
       CAST(sum(untimed_lines + outside_lines) AS BIGINT) AS mistimed_lines,
       CAST(coalesce(sum(resent.data_lines), 0) AS BIGINT) AS resent_lines,
       (SELECT CAST(coalesce(sum(missing_hours), 0) AS BIGINT) FROM gaps WHERE gaps.sender = audited.sender)
           AS missing_hours
FROM audited LEFT JOIN resent USING (file_path) GROUP BY sender
"""

LATE_ARRIVAL_REPORT = f"""
WITH {READINGS_CTE},
delays AS (
    SELECT event_day, asset_number,
           CAST(TRY(make_date(folder_year, folder_month, folder_day)) - event_day AS INTEGER) AS days_late
    FROM readings WHERE folder_year BETWEEN 1 AND 9999
)
SELECT event_day, days_late, count(*) AS row_count, count(DISTINCT asset_number) AS asset_count,
       sum(count(*)) OVER (PARTITION BY event_day ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY event_day) AS share_arrived
FROM delays WHERE days_late IS NOT NULL GROUP BY event_day, days_late
"""

EXPORT_HOURLY_LANDING_CSV = f"""
WITH {READINGS_CTE}
SELECT strftime(event_hour, 'year=%Y/month=%m/day=%d') AS folder, event_hour AS file_hour, count(*) AS row_count,
       min(ts) AS min_ts, max(ts) AS max_ts, count(sensor_value) AS value_count,
       CAST(coalesce(sum(length(description)), 0) AS BIGINT) AS description_chars
FROM readings WHERE moment IS NOT NULL GROUP BY event_hour
"""

# Row counts per asset and hour, which the synthetic feed shares with the real one.
READINGS_PER_ASSET_HOUR = f"""
WITH {READINGS_CTE}
SELECT asset_number, event_hour, count(*) AS count
FROM readings WHERE asset_number IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
"""
