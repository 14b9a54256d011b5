SELECT DISTINCT 'adhoc_request_' || file_name || '_' || mtime_ms AS run_key, file_name, mtime_ms
FROM request_listings
WHERE is_file AND file_name LIKE '%.json'
