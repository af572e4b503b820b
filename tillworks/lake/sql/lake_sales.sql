-- The valid rows of the relation text_rows, typed.
SELECT * EXCLUDE (transaction_date, sale_day, amount, units, failed_columns)
         REPLACE (amount AS transaction_amount, units AS quantity),
       sale_day AS transaction_date_normalized,
       try_cast(verdicts.transaction_amount AS DECIMAL(28, 6)) AS exact_amount
FROM $lake_verdicts AS verdicts
WHERE failed_columns = ''
