WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, region_id) AS visits
    FROM wh_fact NATURAL JOIN wh_date NATURAL JOIN wh_region NATURAL JOIN wh_customer
)
SELECT customer_id,
       count(transaction_key) AS transaction_count,
       count(DISTINCT product_key) AS product_count,
       coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS total_sales,
       min(full_date) AS first_date,
       max(full_date) AS last_date,
       first(region_id ORDER BY visits DESC, region_id) AS usual_region_id
FROM wh_customer LEFT JOIN purchases USING (customer_key, customer_id)
GROUP BY customer_id
