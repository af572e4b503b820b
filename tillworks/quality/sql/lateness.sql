WITH text_rows AS (FROM raw_transactions),
first_rows AS (
    SELECT (ingestion_date - transaction_date_normalized)::INTEGER AS days_late
    FROM $lake_sales
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY ingestion_date, transaction_date_normalized
    ) = 1
)
SELECT DISTINCT days_late,
       count(*) OVER (PARTITION BY days_late) AS transaction_count,
       cume_dist() OVER (ORDER BY days_late) AS cumulative_share
FROM first_rows
