WITH facts AS (
    SELECT 'wh_fact' AS table_name, * FROM wh_fact
    UNION ALL SELECT 'wh_fact_pending', * FROM wh_fact_pending
),
orphans(table_name, column_name, missing_key) AS (
    SELECT table_name, 'date_key', date_key FROM facts ANTI JOIN wh_date USING (date_key)
    UNION ALL SELECT table_name, 'customer_key', customer_key
        FROM facts ANTI JOIN wh_customer USING (customer_key)
    UNION ALL SELECT table_name, 'product_key', product_key
        FROM facts ANTI JOIN wh_product USING (product_key)
    UNION ALL SELECT table_name, 'region_key', region_key
        FROM facts ANTI JOIN wh_region USING (region_key)
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
