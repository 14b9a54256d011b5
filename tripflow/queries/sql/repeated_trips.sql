SELECT * EXCLUDE (partition_date), count(*) AS num_copies, count(DISTINCT partition_date) AS num_files,
       min(partition_date) AS first_month, max(partition_date) AS last_month
FROM ${typed_trips}
GROUP BY ALL
HAVING num_copies > 1
