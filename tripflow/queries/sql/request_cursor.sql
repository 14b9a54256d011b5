SELECT file_name, listed.mtime_ms, max(changed.poll_no) AS since_poll_no
FROM request_listings listed JOIN ${changed_request_files} changed USING (file_name)
WHERE is_file AND listed.poll_no = (SELECT max(poll_no) FROM request_listings)
GROUP BY ALL
