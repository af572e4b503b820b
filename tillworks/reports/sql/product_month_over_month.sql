WITH monthly_sales AS (
    SELECT product_id, year, month,
           sum(transaction_amount)::DECIMAL(28, 2) AS total_sales,
           lag(total_sales) OVER (PARTITION BY product_id ORDER BY year, month)
               AS previous_month_sales
    FROM wh_fact NATURAL JOIN wh_date NATURAL JOIN wh_product
    GROUP BY product_id, year, month
)
SELECT * REPLACE (mom_growth_percentage::DECIMAL(28, 2) AS mom_growth_percentage)
FROM $monthly_growth
