SELECT CASE grouping(pickup_month, borough, pickup_zone_id)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       pickup_month, borough, pickup_zone_id AS zone_id, count(*) AS num_trips,
       sum(passenger_count) AS passenger_count, sum(trip_distance) AS trip_distance, sum(total_amount) AS total_amount
FROM ${described_trips}
GROUP BY ROLLUP (pickup_month, borough, pickup_zone_id)
HAVING num_trips > 0
