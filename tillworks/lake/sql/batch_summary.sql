SELECT (SELECT count(*) FROM raw_transactions) AS input_records,
       (SELECT count(*) FROM $null_rows) AS null_records,
       (SELECT count(*) FROM $quarantined_rows) AS rejected_records,
       count(*) AS valid_records,
       count(*) - count(DISTINCT transaction_id) AS duplicates_removed,
       count(DISTINCT transaction_id) AS final_records,
       (SELECT count(*) FROM $region_daily_sales) AS aggregated_records
FROM $lake_valid_rows
