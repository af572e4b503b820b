WITH members(dimension, member_id) AS (
    SELECT 'customer', customer_id FROM raw_transactions
    UNION SELECT 'product', product_id FROM raw_transactions
    UNION SELECT 'region', region_id FROM raw_transactions
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member_id) AS member_key
FROM members
WHERE trim(member_id, ' ') != '' AND length(member_id) <= 50
