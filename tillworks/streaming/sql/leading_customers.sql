SELECT customer_id, round(sum(exact_amount), 2)::DOUBLE AS total_sales
FROM $first_valid_events
GROUP BY ALL
ORDER BY total_sales DESC, customer_id LIMIT 10
