WITH parsed AS (
    SELECT *, [
        try_cast(if(regexp_full_match(day, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND day >= '0001',
                    day, NULL) AS TIMESTAMP)
        FOR day IN [start_date, end_date]
    ] AS times
    FROM request_configs
)
SELECT request_id,
       CASE WHEN filename || borough || start_date || end_date IS NULL THEN 'bad_field'
            WHEN borough NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island') THEN 'bad_borough'
            WHEN times[1] IS NULL OR times[2] IS NULL THEN 'bad_date' END AS error,
       if(error IS NULL, times[1], NULL) AS start_time, if(error IS NULL, times[2], NULL) AS end_time
FROM parsed
