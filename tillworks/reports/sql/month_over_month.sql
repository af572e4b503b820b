WITH monthly_sales AS (
    SELECT year, month,
           sum(transaction_amount)::DECIMAL(28, 2) AS total_sales,
           lag(total_sales) OVER (ORDER BY year, month) AS previous_month_sales
    FROM wh_fact NATURAL JOIN wh_date
    GROUP BY year, month
)
SELECT * REPLACE (mom_growth_percentage::DECIMAL(28, 2) AS mom_growth_percentage)
FROM $monthly_growth
ORDER BY year, month
