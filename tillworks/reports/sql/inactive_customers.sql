WITH recent AS (FROM wh_fact NATURAL JOIN wh_date WHERE DATE '2026-10-03' - full_date <= 90)
SELECT customer_id FROM wh_customer ANTI JOIN recent USING (customer_key)
ORDER BY customer_id
