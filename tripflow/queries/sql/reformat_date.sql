SELECT file_month || '-01' AS partition_key, count(*) AS num_trips FROM raw_trips GROUP BY ALL
