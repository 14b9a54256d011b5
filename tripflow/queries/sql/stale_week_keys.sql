SELECT strftime(date_trunc('week', pickup_datetime) - INTERVAL 1 DAY, '%Y-%m-%d') AS week_key,
       sum(greatest(new_copies - old_copies, 0))::BIGINT AS added_trips,
       sum(greatest(old_copies - new_copies, 0))::BIGINT AS removed_trips
FROM ${reissue_diff}
WHERE week_key BETWEEN '2023-01-01' AND '2024-03-24'
  AND week_key IN (SELECT partition_key FROM partition_runs WHERE job_name = 'weekly')
GROUP BY ALL
