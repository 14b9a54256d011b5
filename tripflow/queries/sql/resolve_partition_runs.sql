SELECT run_id,
       CASE WHEN job_name NOT IN ('monthly', 'weekly') THEN 'bad_job'
            WHEN NOT coalesce(try_cast(partition_key AS DATE)::VARCHAR = partition_key
                              AND length(partition_key) = 10, false) THEN 'bad_key'
            WHEN window_start IS NULL THEN 'off_calendar' END AS error,
       window_start, window_end, file_month, 'data/raw/taxi_trips_' || file_month || '.parquet' AS raw_path
FROM partition_runs LEFT JOIN ${run_calendar} USING (job_name, partition_key)
