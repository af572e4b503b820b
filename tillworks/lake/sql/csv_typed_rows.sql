WITH text_rows AS $csv_text_rows
SELECT source_file, transaction_id, customer_id, transaction_date,
       if(transaction_amount SIMILAR TO '[+-]?(NaN|Inf|Infinity)',
          try_cast(transaction_amount AS DOUBLE), amount) AS transaction_amount,
       region_id, product_id, units AS quantity, payment_method
FROM $lake_verdicts
