WITH earlier AS (
    WITH text_rows AS (FROM raw_transactions WHERE ingestion_date < DATE '2026-09-21'),
         kept_sales AS $lake_winners
    FROM $daily_totals
),
later AS $region_daily_sales
SELECT region_id,
       transaction_date_normalized,
       CASE WHEN earlier.year IS NULL THEN 'insert'
            WHEN later.year IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       earlier.transaction_count AS old_count, later.transaction_count AS new_count,
       earlier.total_quantity AS old_quantity, later.total_quantity AS new_quantity,
       earlier.total_sales AS old_sales, later.total_sales AS new_sales
FROM earlier FULL JOIN later USING (region_id, transaction_date_normalized)
WHERE (old_count, old_quantity, old_sales) IS DISTINCT FROM (new_count, new_quantity, new_sales)
