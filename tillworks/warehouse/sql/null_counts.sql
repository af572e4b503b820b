WITH filled AS (
    SELECT 'wh_date' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM wh_date
    UNION ALL BY NAME
    SELECT 'wh_region' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM wh_region
    UNION ALL BY NAME
    SELECT 'wh_customer' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM wh_customer
    UNION ALL BY NAME
    SELECT 'wh_product' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM wh_product
    UNION ALL BY NAME
    SELECT 'wh_fact' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM wh_fact
    UNION ALL BY NAME
    SELECT 'wh_fact_pending' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM wh_fact_pending
)
SELECT table_name, column_name, total_rows, total_rows - filled_rows AS violations
FROM filled UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
