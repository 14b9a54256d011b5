WITH files AS (
    SELECT file_name, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS body
    FROM request_files
    WHERE is_file AND file_name LIKE '%.json'
), members AS (
    SELECT *, [if(json_type(body, name) = 'VARCHAR', json_extract_string(body, name), NULL)
               FOR name IN ['$.borough', '$.start_date', '$.end_date', '$.filename']] AS texts
    FROM files
), parsed AS (
    SELECT *, if(json_type(body, '$.filename') IS NULL, file_name, texts[4]) AS filename, [
        try_cast(if(regexp_full_match(day, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND day >= '0001',
                    day, NULL) AS TIMESTAMP)
        FOR day IN texts[2:3]
    ] AS times
    FROM members
)
SELECT file_name,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN filename || texts[1] || texts[2] || texts[3] IS NULL THEN 'bad_field'
            WHEN texts[1] NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island') THEN 'bad_borough'
            WHEN times[1] IS NULL OR times[2] IS NULL THEN 'bad_date' END AS error,
       if(error IS NULL, split_part(filename, '.', 1), NULL) AS report_id,
       if(error IS NULL, texts[1], NULL) AS borough,
       if(error IS NULL, times[1], NULL) AS start_time, if(error IS NULL, times[2], NULL) AS end_time
FROM parsed
