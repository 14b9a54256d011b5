WITH winners AS (
    SELECT report_id, first(file_name ORDER BY mtime_ms DESC, file_name DESC) AS file_name
    FROM ${decode_requests} GROUP BY ALL
)
SELECT report_id, file_name, count(num_trips) AS row_count
FROM winners LEFT JOIN ${adhoc_request_reports} USING (report_id, file_name)
GROUP BY ALL
