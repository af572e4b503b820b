WITH pooled AS (FROM wh_fact UNION ALL FROM wh_fact_pending)
SELECT transaction_key, transaction_id, CASE
    WHEN NOT (
        transaction_key NOTNULL AND transaction_id NOTNULL AND date_key NOTNULL
        AND customer_key NOTNULL AND product_key NOTNULL AND region_key NOTNULL
        AND transaction_amount NOTNULL AND quantity NOTNULL AND payment_method NOTNULL
        AND transaction_count NOTNULL
    ) THEN 'not_null'
    WHEN length(transaction_id) > 50 OR length(payment_method) > 30 THEN 'too_long'
    WHEN transaction_key IN (SELECT transaction_key FROM pooled GROUP BY ALL HAVING count(*) > 1)
        OR transaction_id IN (SELECT transaction_id FROM pooled GROUP BY ALL HAVING count(*) > 1)
        THEN 'unique'
    WHEN date_key NOT IN (SELECT date_key FROM wh_date)
        OR customer_key NOT IN (SELECT customer_key FROM wh_customer)
        OR product_key NOT IN (SELECT product_key FROM wh_product)
        OR region_key NOT IN (SELECT region_key FROM wh_region)
        THEN 'foreign_key'
END AS violation
FROM wh_fact_pending
