WITH too_long AS (
    SELECT count(*) FILTER (length(payment_method) > 30) AS payment_method,
           count(if(length(COLUMNS(* EXCLUDE (payment_method, ingestion_date))) > 50, 1, NULL))
    FROM raw_transactions
)
SELECT column_name,
       if(column_name = 'payment_method', 'varchar(30)', 'varchar(50)') AS bound,
       violations
FROM too_long UNPIVOT (violations FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'transaction_amount', 'decimal(18,2)', count(*)
FROM raw_transactions
WHERE transaction_amount SIMILAR TO '-?0*([1-9]\d{16,}(\.\d+)?|9{16}\.99[5-9]\d*)'
UNION ALL
SELECT 'quantity', 'integer', count(*)
FROM raw_transactions
WHERE quantity SIMILAR TO '-?\d+'
  AND try_cast(quantity AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
