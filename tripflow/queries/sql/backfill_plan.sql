SELECT job_name, partition_key, window_end, coalesce(num_runs, 0) AS num_runs, last_ordered_at,
       CASE job_name
           WHEN 'monthly' THEN (SELECT count(*) FROM raw_trips t WHERE t.file_month = c.file_month)
           ELSE (SELECT count(*) FROM raw_trips
                 WHERE tpep_pickup_datetime >= window_start + 1 AND tpep_pickup_datetime < window_start + 8)
       END AS num_trips
FROM ${run_calendar} c
LEFT JOIN (
    SELECT job_name, partition_key, count(*) AS num_runs, max(ordered_at) AS last_ordered_at
    FROM partition_runs GROUP BY ALL
) USING (job_name, partition_key)
