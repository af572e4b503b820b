SELECT source_file, line_no, len(fields)::INTEGER AS field_count, line_text
FROM $csv_line_fields
WHERE is_data AND len(fields) != 8
