SELECT role, zone_id, count(*) AS num_trips, count(*) / (SELECT count(*) FROM raw_trips) AS share_of_trips,
       min(file_month) AS first_month, max(file_month) AS last_month
FROM (
    SELECT 'pickup' AS role, pulocationid AS zone_id, file_month FROM raw_trips
    UNION ALL
    SELECT 'dropoff', dolocationid, file_month FROM raw_trips
) ANTI JOIN raw_zones ON zone_id = locationid
GROUP BY role, zone_id
