-- Count and sales of each region and day that has facts.
SELECT region_id, full_date AS sale_date,
       count(*) AS transaction_count, sum(transaction_amount)::DECIMAL(28, 2) AS total_sales
FROM wh_fact NATURAL JOIN wh_region NATURAL JOIN wh_date
GROUP BY ALL
