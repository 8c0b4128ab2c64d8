"""DuckDB reference SQL for testing the refine queries."""

from landfall.snapshot.sql import COMMON_CTES

_CUSTOMERS = f"""{COMMON_CTES},
customers AS (
    SELECT *, trim(id, ' ') AS customer_id FROM raw_customers
    WHERE _source_file_hash IN (FROM loaded) AND customer_id <> ''
)
"""

CURRENT_CUSTOMERS = f"""{_CUSTOMERS}
SELECT customer_id, name, email, city, _source_row_uuid AS source_row_uuid, _ingestion_timestamp AS updated_at,
       min(_ingestion_timestamp) OVER (PARTITION BY customer_id) AS first_seen_at
FROM customers
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY _ingestion_timestamp DESC, _record_seq DESC, _source_row_uuid DESC) = 1
"""

CITY_HISTORY = f"""{_CUSTOMERS},
changes AS (
    SELECT *, row_number() OVER load_order AS place, city IS DISTINCT FROM lag(city) OVER load_order AS is_change
    FROM customers WHERE city IS NOT NULL
    WINDOW load_order AS (PARTITION BY customer_id ORDER BY _ingestion_timestamp, _record_seq, _source_row_uuid)
),
periods AS (
    SELECT customer_id, version_no, city, min(_ingestion_timestamp) AS valid_from, count(*) AS deliveries
    FROM (SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY customer_id ORDER BY place) AS version_no
          FROM changes)
    GROUP BY ALL
)
SELECT customer_id, version_no, city, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to, deliveries
FROM periods
"""

EARLY_ORDERS = f"""{_CUSTOMERS},
known AS (SELECT customer_id, min(_ingestion_timestamp) AS customer_loaded_at FROM customers GROUP BY ALL),
order_rows AS (
    SELECT trim(customer_id, ' ') AS customer_id, _ingestion_timestamp AS loaded_at
    FROM raw_orders WHERE _source_file_hash IN (FROM loaded)
)
SELECT customer_id, count(*) AS order_rows,
       count(*) FILTER (customer_loaded_at IS NULL OR customer_loaded_at > loaded_at) AS early_rows,
       min(loaded_at) AS first_order_loaded_at, customer_loaded_at
FROM order_rows LEFT JOIN known USING (customer_id) WHERE customer_id <> ''
GROUP BY customer_id, customer_loaded_at HAVING early_rows > 0
"""

TYPED_INSURANCE_ROWS = rf"""{COMMON_CTES},
cleaned AS (
    SELECT _source_row_uuid,
           translate(trim(COLUMNS('^[^_].*'), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS '\0'
    FROM raw_medical_insurance WHERE _source_file_hash IN (FROM loaded)
),
typed AS (
    SELECT _source_row_uuid,
           if(regexp_full_match(age, '[0-9]{{1,3}}'), age, NULL)::INT AS age,
           if(sex IN ('female', 'male'), sex, NULL) AS sex,
           if(regexp_full_match(bmi, '[0-9]{{1,9}}(\.[0-9]{{1,5}})?'), bmi, NULL)::DECIMAL(14, 5) AS bmi,
           if(regexp_full_match(children, '[0-9]{{1,3}}'), children, NULL)::INT AS children,
           CASE smoker WHEN 'yes' THEN true WHEN 'no' THEN false END AS smoker,
           if(regexp_full_match(region, '(north|south)(east|west)'), region, NULL) AS region,
           if(regexp_full_match(charges, '[0-9]{{1,9}}(\.[0-9]{{1,5}})?'), charges, NULL)::DECIMAL(14, 5) AS charges
    FROM cleaned
)
SELECT *, concat_ws(',', if(age IS NULL, 'age', NULL), if(bmi IS NULL, 'bmi', NULL),
                    if(charges IS NULL, 'charges', NULL), if(children IS NULL, 'children', NULL),
                    if(region IS NULL, 'region', NULL), if(sex IS NULL, 'sex', NULL),
                    if(smoker IS NULL, 'smoker', NULL)) AS faulty_columns,
       faulty_columns = '' AS is_valid
FROM typed
"""
