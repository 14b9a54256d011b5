SELECT partition_date, * EXCLUDE (partition_date, is_new),
       count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM (SELECT *, false AS is_new FROM ${typed_trips} UNION ALL SELECT *, true FROM ${reload_trip_months})
GROUP BY ALL
HAVING old_copies <> new_copies
