WITH members AS $id_dimensions
SELECT row_number() OVER (ORDER BY transaction_id) AS transaction_key,
       transaction_id,
       strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key,
       customer.member_key AS customer_key,
       product.member_key AS product_key,
       region.member_key AS region_key,
       transaction_amount, quantity, payment_method,
       1 AS transaction_count
FROM $warehouse_winners
JOIN members AS customer ON customer.dimension = 'customer' AND customer.member_id = customer_id
JOIN members AS product ON product.dimension = 'product' AND product.member_id = product_id
JOIN members AS region ON region.dimension = 'region' AND region.member_id = region_id
