SELECT nullif(COLUMNS(* EXCLUDE (ingestion_date)), ''), ingestion_date FROM raw_transactions
