SELECT nullif(COLUMNS(* EXCLUDE (row_id, changed_at))::VARCHAR, ''),
       changed_at::DATE AS ingestion_date
FROM source_db_rows
