-- The row counts in the audit table after a first load. Its previews may show any rows, so SQL cannot state them.
SELECT 'trips' AS dataset, file_month AS fetched_month, (sum(count(*)) OVER (ORDER BY file_month))::BIGINT AS row_count
FROM raw_trips GROUP BY file_month
UNION ALL SELECT 'zones', NULL, count(*) FROM raw_zones
UNION ALL SELECT 'zone_counts', NULL, count(*) FROM ${zone_counts}
