-- The totals per region and day of the relation kept_sales.
SELECT region_id,
       transaction_date_normalized,
       year(transaction_date_normalized)::INTEGER AS year,
       month(transaction_date_normalized)::INTEGER AS month,
       day(transaction_date_normalized)::INTEGER AS day,
       count(*) AS transaction_count,
       sum(quantity)::BIGINT AS total_quantity,
       round(sum(exact_amount), 2)::DOUBLE AS total_sales
FROM kept_sales
GROUP BY region_id, transaction_date_normalized
