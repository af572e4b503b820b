-- Every delivered line with its unquoted fields.
WITH bare AS (
    SELECT *, regexp_replace(
        if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r\z', ''
    ) AS content
    FROM csv_lines
)
SELECT *,
       line_no != 1 AND trim(content, ' ') != '' AS is_data,
       list_transform(
           regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: if(
               field SIMILAR TO '"([^"]|"")*"', replace(field[2:-2], '""', '"'), field
           )
       ) AS fields
FROM bare
