-- The complete months and weeks from 2023-01-01 up to 2024-04-01.
SELECT 'monthly' AS job_name, strftime(day, '%Y-%m-%d') AS partition_key, day::DATE AS window_start,
       (day + INTERVAL 1 MONTH)::DATE AS window_end, strftime(day, '%Y-%m') AS file_month
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH) days(day)
UNION ALL
SELECT 'weekly', strftime(day, '%Y-%m-%d'), day::DATE, day::DATE + 7, NULL
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-03-24', INTERVAL 7 DAY) days(day)
