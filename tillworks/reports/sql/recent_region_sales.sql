SELECT region_id, sum(total_sales)::DECIMAL(28, 2) AS total_sales
FROM $region_days
WHERE DATE '2026-10-03' - sale_date <= 30
GROUP BY ALL
ORDER BY total_sales DESC, region_id
