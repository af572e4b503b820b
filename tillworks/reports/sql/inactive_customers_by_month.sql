WITH purchases AS (FROM wh_fact NATURAL JOIN wh_date NATURAL JOIN wh_customer),
counted AS (
    SELECT as_of,
           count(DISTINCT customer_key) FILTER (full_date >= as_of - 90) AS active_customers,
           count(DISTINCT customer_key) AS buyers
    FROM (SELECT DISTINCT last_day(full_date) AS as_of FROM wh_date)
    LEFT JOIN purchases ON full_date <= as_of
    GROUP BY as_of
)
SELECT as_of, active_customers,
       buyers - active_customers AS lapsed_customers,
       (SELECT count(*) FROM wh_customer) - buyers AS never_bought
FROM counted
