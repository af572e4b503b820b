SELECT date_key, region_key,
       count(*) AS transaction_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(transaction_amount)::DECIMAL(18, 2) AS total_sales
FROM wh_fact
GROUP BY date_key, region_key
