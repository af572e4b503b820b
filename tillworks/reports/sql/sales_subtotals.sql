SELECT strftime(full_date, '%Y-%m') AS sales_month, region_id, payment_method,
       count(*) AS transaction_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(transaction_amount)::DECIMAL(28, 2) AS total_sales,
       count(DISTINCT customer_key) AS customer_count
FROM wh_fact NATURAL JOIN wh_date NATURAL JOIN wh_region
GROUP BY CUBE (sales_month, region_id, payment_method)
HAVING count(*) > 0
