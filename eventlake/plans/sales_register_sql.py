"""DuckDB reference queries for the sales register jobs."""

from eventlake.plans.common_sql import CHANGES_CTE, CSV_FIELDS, SALES_CTE
from eventlake.schemas import SALE_SCHEMA

_DOWNLOAD_CTE = rf"""
download AS (
    SELECT line_no, csv_line, {CSV_FIELDS} AS fields FROM property_csv_lines WHERE regexp_matches(csv_line, '\S')
),
typed AS (
    SELECT *, fields[1] AS id,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS INTEGER) END AS price_paid,
           CASE WHEN regexp_full_match(fields[3], '\d\d\d\d-\d\d-\d\d( \d\d:\d\d(:\d\d)?)?') AND fields[3] >= '0001'
                THEN try_strptime(fields[3], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END
               AS transaction_date,
           {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(SALE_SCHEMA.names[3:], start=4))}
    FROM download
)"""

_COLUMN_PROFILE_TEMPLATE = """
SELECT '{name}' AS column_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(copies) FILTER (cell IS NULL), 0) AS BIGINT) AS null_count, count(cell) AS distinct_count,
       coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count,
       any_value(text ORDER BY copies DESC, text) AS top_text, CAST(max(length(text)) AS INTEGER) AS max_length
FROM (
    SELECT {name} AS cell, CASE WHEN typeof({name}) = 'VARCHAR' THEN CAST({name} AS VARCHAR) END AS text,
           count(*) AS copies
    FROM property_sales GROUP BY {name}
)
"""

PROPERTY_CSV_LOAD = (
    f"WITH {_DOWNLOAD_CTE} SELECT * EXCLUDE (line_no, csv_line, fields) FROM typed"
)

PROPERTY_CSV_QUARANTINE = f"""
WITH {_DOWNLOAD_CTE},
checked AS (
    SELECT *, CASE WHEN len(fields) < 14 THEN 'short' WHEN id IS NULL THEN 'no_id'
                   WHEN (price_paid > 0) IS NOT TRUE THEN 'bad_price'
                   WHEN transaction_date IS NULL THEN 'bad_date' END AS fault
    FROM typed
)
SELECT line_no,
       coalesce(fault, CASE WHEN line_no > min(line_no) OVER (PARTITION BY id, fault) THEN 'repeated_id' END) AS reason,
       CAST(len(fields) AS INTEGER) AS field_count, csv_line
FROM checked QUALIFY reason IS NOT NULL
"""

PROPERTY_COLUMN_PROFILE = "UNION ALL".join(
    _COLUMN_PROFILE_TEMPLATE.format(name=name) for name in SALE_SCHEMA.names
)

PROPERTY_PUBLISH_BY_YEAR = f"""
WITH {SALES_CTE},
tidied AS (
    SELECT id, transaction_date, price_paid, upper(replace(postcode, ' ', '')) AS code,
           CASE WHEN regexp_full_match(code, '[A-Z][A-Z]?[0-9][A-Z0-9]?[0-9][A-Z][A-Z]') THEN code[:-4] END
               AS postcode_district,
           upper(trim(town_city, ' ')) AS town_city
    FROM priced WHERE id IS NOT NULL
)
SELECT id, CAST(year(transaction_date) AS INTEGER) AS sale_year, transaction_date, price_paid,
       postcode_district || ' ' || code[-3:] AS postcode, postcode_district, town_city
FROM tidied
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY transaction_date DESC, price_paid DESC, postcode DESC NULLS LAST, town_city DESC NULLS LAST
) = 1
"""

PROPERTY_CHANGES_MERGE = f"""
WITH {SALES_CTE}, {CHANGES_CTE}
SELECT * EXCLUDE (sale_day) FROM sales ANTI JOIN changes USING (id)
UNION ALL
SELECT * EXCLUDE (change_id, published_at, record_status) FROM changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC, change_id DESC) = 1 AND record_status <> 'D'
"""

PROPERTY_DOUBLE_REGISTRATIONS = f"""
WITH {SALES_CTE}
SELECT postcode, paon, saon, street, sale_day, price_paid,
       count(DISTINCT id) AS id_count, min(id) AS first_id, max(id) AS last_id
FROM addressed WHERE price_paid IS NOT NULL GROUP BY ALL HAVING id_count > 1
"""

# DuckDB computes Levenshtein distance on bytes, so first map each pair's characters to single-byte characters.
PROPERTY_STREET_VARIANTS = """
WITH streets AS (
    SELECT *, count(*) AS copies, row_number() OVER (PARTITION BY postcode ORDER BY count(*) DESC, street) AS place
    FROM (SELECT upper(replace(postcode, ' ', '')) AS postcode, upper(trim(street, ' ')) AS street FROM property_sales)
    WHERE postcode <> '' AND street <> '' GROUP BY postcode, street
),
pairs AS (
    SELECT own.postcode, own.street, usual.street AS usual_street, usual.place,
           own.copies AS street_rows, usual.copies AS usual_rows,
           array_to_string(list_distinct(string_split(own.street || usual.street, '')), '') AS letters,
           (SELECT string_agg(chr(CAST(range AS INTEGER)), '') FROM range(1, 128)) AS bytes
    FROM streets own JOIN streets usual ON usual.postcode = own.postcode AND usual.place < own.place
)
SELECT DISTINCT ON (postcode, street) postcode, street, usual_street,
       CAST(levenshtein(translate(street, letters, bytes), translate(usual_street, letters, bytes)) AS INTEGER)
           AS edit_distance,
       street_rows, usual_rows
FROM pairs WHERE edit_distance <= 3 ORDER BY postcode, street, place
"""
