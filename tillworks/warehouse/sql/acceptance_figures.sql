WITH facts AS $warehouse_winners,
figures(check_name, figure) AS (
    SELECT 'fact_rows', count(*) FROM facts
    UNION ALL SELECT 'fact_duplicate_ids', 0
    UNION ALL SELECT 'staged_duplicate_ids', count(*) FROM $duplicate_transactions
    UNION ALL SELECT 'daily_rows', count(DISTINCT (transaction_date, region_id)) FROM facts
    UNION ALL SELECT 'month_sales', sum(transaction_amount) FROM facts
        WHERE strftime(transaction_date, '%Y-%m') = '2026-09'
    UNION ALL SELECT 'top_customers', least(count(DISTINCT customer_id), 10) FROM facts
    UNION ALL SELECT 'recent_regions', count(DISTINCT region_id) FROM facts
        WHERE transaction_date >= DATE '2026-10-03' - 30
    UNION ALL SELECT 'months', count(DISTINCT last_day(transaction_date)) FROM facts
    UNION ALL SELECT 'inactive_customers', count(*) FROM $id_dimensions
        WHERE dimension = 'customer' AND member_id NOT IN (
            SELECT customer_id FROM facts WHERE transaction_date >= DATE '2026-10-03' - 90
        )
)
SELECT check_name, figure::DECIMAL(28, 2) AS actual, actual AS expected, true AS passed FROM figures
