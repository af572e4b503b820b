WITH batch AS (WITH text_rows AS (FROM raw_transactions) FROM $lake_winners),
stream AS $first_feed_sales
SELECT transaction_id,
       CASE WHEN stream.quantity IS NULL THEN 'batch_only'
            WHEN batch.quantity IS NULL THEN 'stream_only'
            WHEN batch.transaction_date_normalized = stream.transaction_date_normalized
                AND batch.exact_amount = stream.exact_amount
                AND batch.customer_id = stream.customer_id
                AND batch.region_id = stream.region_id
                AND batch.product_id = stream.product_id
                AND batch.quantity = stream.quantity
                AND batch.payment_method = stream.payment_method THEN 'match'
            ELSE 'differs' END AS status,
       batch.transaction_amount AS batch_amount,
       stream.transaction_amount AS stream_amount
FROM batch FULL JOIN stream USING (transaction_id)
