"""DuckDB reference queries for the property market reports."""

from eventlake.plans.common_sql import CHANGES_CTE, SALES_CTE

PROPERTY_MONTHLY_MEDIAN = f"""
WITH {SALES_CTE},
months AS (
    SELECT county, CAST(date_trunc('month', sale_day) AS DATE) AS sale_month, count(*) AS sale_count,
           median(CAST(price_paid AS DOUBLE)) AS median_price
    FROM priced GROUP BY ALL
)
SELECT months.*, earlier.median_price AS prior_median, months.median_price / earlier.median_price AS yearly_ratio
FROM months LEFT JOIN months earlier
  ON earlier.county IS NOT DISTINCT FROM months.county AND earlier.sale_month = months.sale_month - INTERVAL 1 YEAR
"""

PROPERTY_AREA_ROLLUP = f"""
WITH {SALES_CTE}
SELECT CASE grouping(county, district, town_city)
           WHEN 0 THEN 'town' WHEN 1 THEN 'district' WHEN 3 THEN 'county' ELSE 'all' END AS grain,
       county, district, town_city, count(*) AS sale_count, CAST(sum(price_paid) AS BIGINT) AS total_paid,
       avg(price_paid) AS avg_price,
       count(*) FILTER (property_type = 'D') AS detached, count(*) FILTER (property_type = 'S') AS semi_detached,
       count(*) FILTER (property_type = 'T') AS terraced, count(*) FILTER (property_type = 'F') AS flats,
       sale_count - detached - semi_detached - terraced - flats AS other_types,
       count(*) FILTER (new_build = 'Y') AS new_builds, count(*) FILTER (estate_type = 'L') AS leaseholds
FROM priced GROUP BY ROLLUP (county, district, town_city) HAVING count(*) > 0
"""

PROPERTY_TOP_SALES = f"""
WITH {SALES_CTE}
SELECT county, CAST(year(sale_day) AS INTEGER) AS sale_year,
       CAST(row_number() OVER (PARTITION BY county, sale_year ORDER BY max(price_paid) DESC, id) AS INTEGER) AS place,
       id, max(price_paid) AS price_paid
FROM priced WHERE id IS NOT NULL AND county IS NOT NULL GROUP BY county, sale_year, id
QUALIFY place <= 5
"""

PROPERTY_REPEAT_SALES = f"""
WITH {SALES_CTE},
deals AS (
    SELECT postcode, paon, saon, street, sale_day, max(price_paid) AS price_paid
    FROM addressed WHERE price_paid > 0 GROUP BY ALL
)
SELECT *, lag(sale_day) OVER address AS previous_day, lag(price_paid) OVER address AS previous_price,
       CAST(sale_day - previous_day AS INTEGER) AS days_held, price_paid / previous_price AS price_ratio
FROM deals WINDOW address AS (PARTITION BY postcode, paon, saon, street ORDER BY sale_day)
QUALIFY previous_day IS NOT NULL
"""

PROPERTY_COMPARABLES = f"""
WITH {SALES_CTE}
SELECT id, transaction_date, price_paid, count(*) OVER past_year AS comparable_count,
       avg(price_paid) OVER past_year AS comparable_avg, price_paid / comparable_avg AS price_ratio
FROM priced WHERE county IS NOT NULL AND town_city IS NOT NULL AND property_type IS NOT NULL
WINDOW past_year AS (
    PARTITION BY county, town_city, property_type ORDER BY sale_day
    RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""

# Expected output rows of the two models, excluding the prediction columns.
SALES_TO_VALUE = f"WITH {SALES_CTE} SELECT id, transaction_date, price_paid FROM priced WHERE year(sale_day) >= 2023"

SALES_TO_CLASSIFY = f"""
WITH {SALES_CTE}
SELECT id, transaction_date, price_paid, property_type FROM priced
WHERE (property_type IN ('D', 'S', 'T', 'F', 'O') AND year(sale_day) < 2023) IS NOT TRUE
"""

PROPERTY_RELEASE_REVISIONS = f"""
WITH {SALES_CTE}, {CHANGES_CTE},
cuts AS (
    SELECT DISTINCT CAST(date_trunc('month', published_at) AS DATE) AS release_month, is_after,
           release_month + to_months(CAST(is_after AS INTEGER)) AS cut
    FROM changes, (VALUES (false), (true)) AS sides (is_after)
),
latest AS (
    SELECT * FROM cuts JOIN changes ON published_at < cut
    QUALIFY row_number() OVER (PARTITION BY release_month, is_after, id ORDER BY published_at DESC, change_id DESC) = 1
),
registers AS (
    SELECT release_month, is_after, county, transaction_date, price_paid FROM latest WHERE record_status <> 'D'
    UNION ALL
    SELECT release_month, is_after, county, transaction_date, price_paid
    FROM (SELECT * FROM cuts, priced) ANTI JOIN latest USING (release_month, is_after, id)
)
SELECT release_month, county, CAST(year(transaction_date) AS INTEGER) AS sale_year,
       count(*) FILTER (is_after) AS sale_count, median(price_paid) FILTER (is_after) AS median_price,
       count(*) FILTER (NOT is_after) AS previous_count, median(price_paid) FILTER (NOT is_after) AS previous_median
FROM registers WHERE price_paid > 0 AND transaction_date IS NOT NULL GROUP BY ALL
"""
