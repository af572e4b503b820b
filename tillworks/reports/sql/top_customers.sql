SELECT customer_id, sum(transaction_amount)::DECIMAL(28, 2) AS total_sales
FROM wh_customer NATURAL JOIN wh_fact
GROUP BY ALL
ORDER BY total_sales DESC, customer_id LIMIT 10
