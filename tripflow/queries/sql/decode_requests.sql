SELECT file_name, mtime_ms, report_id, borough, start_time, end_time
FROM ${validate_request_files} JOIN request_files USING (file_name)
WHERE error IS NULL
