WITH figures(check_name, actual, expected) AS (
    SELECT 'staged_id_rows', count(*)::DECIMAL(28, 2), 2
    FROM raw_transactions WHERE transaction_id = 'S000000000000'
    UNION ALL
    SELECT 'staged_null_ids', count(*), 0
    FROM raw_transactions WHERE transaction_id IS NULL OR transaction_id = ''
    UNION ALL
    SELECT 'negative_facts', count(*), 0 FROM wh_fact WHERE transaction_amount < 0
    UNION ALL
    SELECT 'payment_methods', count(DISTINCT payment_method), 4 FROM wh_fact
    UNION ALL
    SELECT 'closed_month_sales', sum(transaction_amount), NULL
    FROM wh_fact WHERE date_key IN (SELECT date_key FROM wh_date WHERE (year, month) = (2024, 12))
    UNION ALL
    SELECT 'pending_sales', sum(transaction_amount), NULL FROM wh_fact_pending
)
SELECT check_name, actual::DECIMAL(28, 2) AS actual, expected::DECIMAL(28, 2) AS expected,
       actual IS NOT DISTINCT FROM expected AS passed
FROM figures
