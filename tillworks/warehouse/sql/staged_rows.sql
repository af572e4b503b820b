SELECT * EXCLUDE (source_file, line_no, field_count) FROM $csv_text_rows WHERE field_count = 8
