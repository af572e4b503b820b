WITH text_rows AS (FROM raw_transactions), kept_sales AS $lake_winners
SELECT * FROM $daily_totals
ORDER BY transaction_date_normalized, region_id
