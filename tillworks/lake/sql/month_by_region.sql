SELECT region_id,
       count(*) AS sales_days,
       sum(transaction_count)::BIGINT AS transaction_count,
       sum(total_quantity)::BIGINT AS total_quantity,
       round(fsum(total_sales), 2) AS total_sales
FROM $region_daily_sales
WHERE year = 2026 AND month = 9
GROUP BY region_id
