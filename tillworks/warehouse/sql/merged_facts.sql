WITH standing AS (
    SELECT transaction_id, transaction_key, struct_pack(
        full_date, customer_id, product_id, region_id, transaction_amount, quantity, payment_method
    ) AS stored
    FROM wh_fact
    LEFT JOIN wh_date USING (date_key)
    LEFT JOIN wh_customer USING (customer_key)
    LEFT JOIN wh_product USING (product_key)
    LEFT JOIN wh_region USING (region_key)
),
delivered AS (
    SELECT transaction_id, struct_pack(
        full_date := transaction_date,
        customer_id, product_id, region_id, transaction_amount, quantity, payment_method
    ) AS offered
    FROM $warehouse_winners
),
merged AS (
    SELECT transaction_id,
           coalesce(
               transaction_key,
               (SELECT coalesce(max(transaction_key), 0) FROM wh_fact)
                   + row_number() OVER (PARTITION BY stored IS NULL ORDER BY transaction_id)
           ) AS transaction_key,
           coalesce(offered, stored) AS sale,
           CASE WHEN stored IS NULL THEN 'inserted'
                WHEN sale IS DISTINCT FROM stored THEN 'updated'
                ELSE 'kept' END AS merge_action
    FROM standing FULL JOIN delivered USING (transaction_id)
)
SELECT transaction_id, transaction_key, sale.*, merge_action FROM merged
