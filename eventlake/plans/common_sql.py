"""CTEs and fragments shared by the SQL queries. Timestamps are timezone-naive UTC."""

VALID_TS_FILTER = "ts BETWEEN -62135596800 AND 253402300799"

# `readings` with derived time columns, and the filtered subsets used by the reports.
READINGS_CTE = f"""
readings AS (
    SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at),
           CAST(floor(epoch(landed_at)) AS BIGINT) AS landed_ts,
           CASE WHEN {VALID_TS_FILTER} THEN make_timestamp(ts * 1000000) END AS moment,
           CAST(moment AS DATE) AS event_day,
           date_trunc('hour', moment) AS event_hour,
           CASE WHEN regexp_full_match(asset_number, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(asset_number AS BIGINT) END AS asset_id
    FROM sensor_readings
),
measured AS (SELECT * FROM readings WHERE asset_number IS NOT NULL AND isfinite(sensor_value)),
usable AS (SELECT * FROM measured WHERE moment IS NOT NULL),
in_range AS (SELECT * FROM usable WHERE sensor_value >= 0 AND sensor_value < 1)"""

READING_COLUMNS = "asset_number, ts, sensor_value, description, folder_year, folder_month, folder_day, landed_at"

EVENT_COLUMNS = """
    asset_number, ts AS event_ts, moment AS event_date, CAST(strftime(moment, '%Y%m%d') AS INTEGER) AS date_key,
    sensor_value, description, folder_year AS ingest_year, folder_month AS ingest_month, folder_day AS ingest_day"""

# Parse `csv_line` into unquoted fields, converting empty fields to null.
CSV_FIELDS = """
    list_transform(
        regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    )"""

# Parse landing files into non-blank `file_lines`, non-header `data_lines` and typed `landed` rows.
LANDED_CTE = rf"""
file_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1 AS is_header
    FROM (
        SELECT file_path, landed_at AT TIME ZONE 'UTC' AS landed_at,
               unnest(lines) AS csv_line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM landing_files)
    )
    WHERE regexp_matches(csv_line, '\S')
),
data_lines AS (SELECT *, {CSV_FIELDS} AS fields FROM file_lines WHERE NOT is_header),
landed AS (
    SELECT *, fields[1] AS asset_number,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS ts,
           CASE WHEN regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity')
                THEN TRY_CAST(fields[3] AS DOUBLE) END AS sensor_value,
           fields[4] AS description,
           CAST(regexp_extract(file_path, 'year=([0-9]+)', 1) AS INTEGER) AS folder_year,
           CAST(regexp_extract(file_path, 'month=([0-9]+)', 1) AS INTEGER) AS folder_month,
           CAST(regexp_extract(file_path, 'day=([0-9]+)', 1) AS INTEGER) AS folder_day,
           CASE WHEN {VALID_TS_FILTER} THEN make_timestamp(ts * 1000000) END AS moment
    FROM data_lines
)"""

# `sales` adds the sale date, `priced` deduplicates valid sales, and `addressed` normalises and filters addresses.
SALES_CTE = """
sales AS (
    SELECT * REPLACE (transaction_date AT TIME ZONE 'UTC' AS transaction_date),
           CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS sale_day
    FROM property_sales
),
priced AS (SELECT DISTINCT * FROM sales WHERE price_paid > 0 AND sale_day IS NOT NULL),
addressed AS (
    SELECT * FROM (
        SELECT id, price_paid, sale_day, upper(replace(postcode, ' ', '')) AS postcode,
               upper(trim(paon, ' ')) AS paon, coalesce(upper(trim(saon, ' ')), '') AS saon,
               coalesce(upper(trim(street, ' ')), '') AS street
        FROM sales
    )
    WHERE postcode <> '' AND paon <> '' AND sale_day IS NOT NULL
)"""

# Deduplicated change records with a non-null sale ID and a valid status.
CHANGES_CTE = """
changes AS (
    SELECT DISTINCT * REPLACE (
        published_at AT TIME ZONE 'UTC' AS published_at, transaction_date AT TIME ZONE 'UTC' AS transaction_date
    )
    FROM property_changes WHERE id IS NOT NULL AND record_status IN ('A', 'C', 'D')
)"""
