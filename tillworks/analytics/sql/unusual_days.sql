WITH centred AS (
    SELECT *, median(total_sales::DECIMAL(32, 4)) OVER peers AS centre
    FROM $region_days
    WINDOW peers AS (PARTITION BY region_id, dayofweek(sale_date))
),
measured AS (
    SELECT *, median(abs(total_sales - centre)) OVER peers AS deviation
    FROM centred
    WINDOW peers AS (PARTITION BY region_id, dayofweek(sale_date))
)
SELECT region_id, sale_date, total_sales,
       centre::DOUBLE AS typical_sales,
       deviation::DOUBLE AS spread,
       deviation > 0 AND abs(total_sales - centre) > 5 * deviation AS is_anomaly
FROM measured
