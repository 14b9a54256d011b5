WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY ordered_at, run_id) AS turn
    FROM partition_runs JOIN ${resolve_partition_runs} USING (run_id)
    WHERE error IS NULL
), stored AS (
    SELECT * FROM raw_trips JOIN (SELECT file_month, min(turn) AS since FROM runs GROUP BY ALL) USING (file_month)
), paired AS (
    SELECT run_id, job_name, partition_key, total_amount AS amount, since <= turn AS is_there,
           if(job_name = 'monthly', runs.file_month = stored.file_month,
              tpep_pickup_datetime >= window_start + 1 AND tpep_pickup_datetime < window_start + 8) AS is_covered
    FROM runs LEFT JOIN stored ON true
)
SELECT run_id, job_name, partition_key, count(*) FILTER (is_there AND is_covered) AS num_trips,
       sum(amount) FILTER (is_there AND is_covered AND isfinite(amount)) AS total_amount,
       count(*) FILTER (is_there) AS table_rows,
       if(job_name = 'weekly', count(*) FILTER (is_covered AND NOT is_there), NULL) AS missed_trips
FROM paired
GROUP BY run_id, job_name, partition_key
