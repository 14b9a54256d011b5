-- Each version is checked as a file of its own. The longer name keeps the stem and tells the versions apart.
WITH request_files AS (
    SELECT file_name || '.' || mtime_ms || '.json' AS file_name, true AS is_file, mtime_ms, body, poll_no,
           file_name AS listed_name
    FROM ${request_run_ledger}
), winners AS (
    SELECT *
    FROM ${validate_request_files} JOIN request_files USING (file_name)
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY poll_no DESC, mtime_ms DESC, listed_name DESC) = 1
)
SELECT report_id, listed_name AS file_name, poll_no, hour_of_day, day_of_week_num, day_of_week,
       sum(weight)::BIGINT AS num_trips
FROM winners JOIN ${weighted_pickups} USING (borough)
WHERE pickup_datetime >= start_time AND pickup_datetime < end_time
GROUP BY 1, 2, 3, 4, 5, 6
