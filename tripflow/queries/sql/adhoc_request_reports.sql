WITH winners AS (
    SELECT *
    FROM ${validate_request_files} JOIN request_files USING (file_name)
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY mtime_ms DESC, file_name DESC) = 1
)
SELECT report_id, file_name, hour_of_day, day_of_week_num, day_of_week, sum(weight)::BIGINT AS num_trips
FROM winners JOIN ${weighted_pickups} USING (borough)
WHERE pickup_datetime >= start_time AND pickup_datetime < end_time
GROUP BY ALL
