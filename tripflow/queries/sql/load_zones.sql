WITH records AS (
    SELECT list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
               lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM zone_csv_lines
    WHERE regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*)){5}')
)
SELECT try_cast(fields[4] AS BIGINT) AS zone_id, fields[3] AS zone, fields[5] AS borough, fields[2] AS geometry
FROM records
WHERE fields[4] IS NULL OR (regexp_full_match(fields[4], '[+-]?[0-9]+') AND zone_id IS NOT NULL)
