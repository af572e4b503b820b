WITH files AS (
    SELECT source_file, count(*) AS line_count, list((line_no, line_text) ORDER BY line_no) AS lines
    FROM csv_lines
    GROUP BY source_file
)
SELECT source_file, min(source_file) OVER (PARTITION BY lines) AS original_file, line_count
FROM files
QUALIFY source_file != original_file
