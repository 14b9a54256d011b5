SELECT pulocationid AS zone_id, month(tpep_pickup_datetime)::INTEGER AS month_number,
       count(*) FILTER (year(tpep_pickup_datetime) = 2023) AS trips_2023,
       count(*) FILTER (year(tpep_pickup_datetime) = 2024) AS trips_2024,
       sum(total_amount) FILTER (year(tpep_pickup_datetime) = 2023) AS amount_2023,
       sum(total_amount) FILTER (year(tpep_pickup_datetime) = 2024) AS amount_2024,
       (trips_2024 - trips_2023) / nullif(trips_2023, 0) AS trip_growth
FROM raw_trips
WHERE pulocationid IS NOT NULL AND year(tpep_pickup_datetime) IN (2023, 2024) AND month_number <= 3
GROUP BY zone_id, month_number
