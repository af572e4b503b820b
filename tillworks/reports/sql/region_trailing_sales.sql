SELECT as_of, region_id,
       sum(transaction_count)::BIGINT AS transaction_count,
       sum(total_sales)::DECIMAL(28, 2) AS total_sales
FROM (SELECT DISTINCT full_date AS as_of FROM wh_date)
JOIN $region_days ON sale_date BETWEEN as_of - 30 AND as_of
GROUP BY ALL
