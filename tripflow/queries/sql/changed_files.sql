SELECT poll_no, change, count(*) AS row_count FROM ${changed_request_files} GROUP BY ALL
