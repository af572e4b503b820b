-- The first valid row of each transaction on the transaction feed.
WITH text_rows AS $feed_text_rows
SELECT * FROM $lake_sales QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY transaction_id)
