SELECT file_month, job_name, partition_key, window_start, window_end, num_trips
FROM ${run_calendar} JOIN ${backfill_plan} USING (job_name, partition_key, window_end)
WHERE job_name = 'monthly'
