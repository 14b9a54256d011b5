WITH files AS (
    SELECT * FROM (SELECT *, dense_rank() OVER (ORDER BY poll_no) AS turn FROM request_listings)
    WHERE is_file AND file_name LIKE '%.json'
)
SELECT later.poll_no, later.file_name, if(earlier.mtime_ms IS NULL, 'new', 'modified') AS change,
       later.mtime_ms, earlier.mtime_ms AS previous_mtime_ms
FROM files later LEFT JOIN files earlier ON earlier.file_name = later.file_name AND earlier.turn = later.turn - 1
WHERE earlier.mtime_ms IS DISTINCT FROM later.mtime_ms
