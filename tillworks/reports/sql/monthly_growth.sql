-- The relation monthly_sales with its growth, in whole cents because DuckDB divides as doubles.
SELECT * EXCLUDE (change, base), (
    sign(change) * sign(base) * ((abs(change) * 20000 + abs(base)) // (2 * abs(base)))
)::DECIMAL(30, 0) * 0.01 AS mom_growth_percentage
FROM (
    SELECT *,
           ((total_sales - previous_month_sales) * 100)::HUGEINT AS change,
           nullif(previous_month_sales * 100, 0)::HUGEINT AS base
    FROM monthly_sales
)
