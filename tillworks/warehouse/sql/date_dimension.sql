SELECT DISTINCT
    strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
    full_date,
    year(full_date)::INTEGER AS year,
    month(full_date)::INTEGER AS month,
    day(full_date)::INTEGER AS day
FROM $warehouse_verdicts
WHERE full_date IS NOT NULL
