SELECT region_id, year, month,
       row_number() OVER (
           PARTITION BY region_id, year, month ORDER BY sum(transaction_amount) DESC, customer_id
       )::INTEGER AS sales_rank,
       customer_id,
       sum(transaction_amount)::DECIMAL(28, 2) AS total_sales
FROM wh_fact NATURAL JOIN wh_date NATURAL JOIN wh_region NATURAL JOIN wh_customer
GROUP BY region_id, year, month, customer_id
QUALIFY sales_rank <= 10
