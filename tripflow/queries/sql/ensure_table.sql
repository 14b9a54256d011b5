SELECT file_month AS partition_date, count(*) AS row_count FROM raw_trips GROUP BY ALL
