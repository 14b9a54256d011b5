SELECT partition_date AS file_month, pickup_month, count(*) AS num_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY partition_date) AS share_of_file,
       CASE WHEN pickup_month IS NULL THEN 'unknown' WHEN pickup_month = partition_date THEN 'on_time'
            WHEN pickup_month < partition_date THEN 'late' ELSE 'early' END AS timing,
       count(*) FILTER ((pickup_datetime >= '2023-01-02' AND pickup_datetime < '2024-04-01') IS NOT TRUE)
           AS outside_weeks
FROM ${described_trips}
GROUP BY partition_date, pickup_month
