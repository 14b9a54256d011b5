SELECT strftime(period - INTERVAL 2 DAY, '%Y-%m-%d') AS week_key, *
FROM ${weekly_totals}
WHERE week_key BETWEEN '2023-01-01' AND '2024-03-24'
  AND week_key IN (SELECT partition_key FROM partition_runs WHERE job_name = 'weekly')
