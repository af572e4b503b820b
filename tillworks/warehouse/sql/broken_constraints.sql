WITH facts AS (FROM wh_fact UNION ALL FROM wh_fact_pending),
daily AS (
    SELECT date_key, region_key,
           sum(quantity) AS total_quantity, sum(transaction_amount) AS total_sales
    FROM facts GROUP BY ALL
),
cells(table_name, column_name, value) AS (
    SELECT 'fact_transactions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM facts)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_region_daily_sales', * FROM (SELECT COLUMNS(*)::VARCHAR FROM daily)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_date', 'full_date', full_date::VARCHAR FROM wh_date
    UNION ALL SELECT 'dim_region', 'region_id', region_id FROM wh_region
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM wh_product
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id FROM wh_customer
),
judged AS (
    SELECT table_name, column_name, [
        if(value IS NULL, 'not null', NULL),
        if(column_name LIKE '%_id' AND length(value) > 50, 'varchar(50)', NULL),
        if(column_name = 'payment_method' AND length(value) > 30, 'varchar(30)', NULL),
        if(column_name SIMILAR TO '.*_id|full_date|transaction_key'
           AND count(value) OVER (PARTITION BY table_name, column_name, value) > 1, 'unique', NULL),
        if(column_name || value IN (SELECT column_name || missing_key FROM $orphan_keys),
           'foreign key', NULL)
    ] AS broken
    FROM cells
)
SELECT table_name, column_name, constraint_name, count(*) AS violations
FROM judged, unnest(broken) AS found(constraint_name)
WHERE constraint_name IS NOT NULL
GROUP BY ALL
