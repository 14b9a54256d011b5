SELECT file_name, report_id, count(*) OVER (PARTITION BY report_id) AS num_files,
       row_number() OVER latest_first AS place, first(file_name) OVER latest_first AS winner
FROM ${validate_request_files} JOIN request_files USING (file_name)
WHERE error IS NULL
WINDOW latest_first AS (PARTITION BY report_id ORDER BY mtime_ms DESC, file_name DESC)
QUALIFY num_files > 1
