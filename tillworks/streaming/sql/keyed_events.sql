SELECT transaction_id,
       (SELECT min(date_key) FROM wh_date WHERE full_date = sale.event_instant::DATE) AS date_key,
       (SELECT min(customer_key) FROM wh_customer WHERE customer_id = sale.customer_id)
           AS customer_key,
       (SELECT min(region_key) FROM wh_region WHERE region_id = sale.region_id) AS region_key,
       quantity,
       amount
FROM $first_valid_events AS sale
