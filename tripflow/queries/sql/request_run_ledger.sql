SELECT 'adhoc_request_' || file_name || '_' || mtime_ms AS run_key, file_name, mtime_ms, poll_no, body, times_offered
FROM (
    SELECT file_name, mtime_ms, min(poll_no) AS poll_no, count(*) AS times_offered
    FROM ${changed_request_files} GROUP BY ALL
) JOIN request_listings USING (file_name, mtime_ms, poll_no)
