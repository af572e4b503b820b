WITH standing(dimension, member_id, member_key) AS (
    SELECT 'customer', customer_id, customer_key FROM wh_customer
    UNION ALL SELECT 'product', product_id, product_key FROM wh_product
    UNION ALL SELECT 'region', region_id, region_key FROM wh_region
),
highest AS (SELECT dimension, max(member_key) AS last_key FROM standing GROUP BY dimension)
SELECT *, false AS is_new FROM standing
UNION ALL
SELECT dimension, member_id,
       coalesce(last_key, 0) + row_number() OVER (PARTITION BY dimension ORDER BY member_id), true
FROM $id_dimensions
ANTI JOIN standing USING (dimension, member_id)
LEFT JOIN highest USING (dimension)
