SELECT partition_date, pickup_zone_id, date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS num_trips
FROM ${reload_trip_months}
WHERE partition_date <> '2023-06'
GROUP BY ALL
