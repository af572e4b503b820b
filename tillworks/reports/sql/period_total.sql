SELECT sum(transaction_amount) FILTER ((year, month) = (2026, 9))::DECIMAL(28, 2) AS total_sales
FROM wh_fact NATURAL JOIN wh_date
