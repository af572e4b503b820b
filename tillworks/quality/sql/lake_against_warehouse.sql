WITH text_rows AS (FROM raw_transactions),
lake AS (
    SELECT region_id, transaction_date_normalized AS sale_date,
           count(*) AS lake_count, round(sum(exact_amount), 2)::DECIMAL(38, 2) AS lake_sales
    FROM $lake_winners GROUP BY ALL
),
warehouse AS (
    SELECT region_id, transaction_date AS sale_date,
           count(*) AS warehouse_count, sum(transaction_amount) AS warehouse_sales
    FROM $warehouse_winners GROUP BY ALL
)
SELECT region_id, sale_date, lake_count, warehouse_count, lake_sales, warehouse_sales,
       coalesce(lake_sales, 0) - coalesce(warehouse_sales, 0) AS sales_difference,
       CASE WHEN warehouse_count IS NULL THEN 'lake_only'
            WHEN lake_count IS NULL THEN 'warehouse_only'
            WHEN lake_count = warehouse_count AND sales_difference = 0 THEN 'match'
            ELSE 'differs' END AS status
FROM lake FULL JOIN warehouse USING (region_id, sale_date)
