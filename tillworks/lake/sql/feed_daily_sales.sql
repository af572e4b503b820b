WITH kept_sales AS $first_feed_sales
SELECT * FROM $daily_totals
