SELECT file_name, count(weight) AS num_trips, coalesce(sum(weight), 0)::BIGINT AS reported_trips,
       count(DISTINCT pulocationid) AS num_zones, sum(total_amount) AS total_amount,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ${decode_requests} r
LEFT JOIN ${weighted_pickups} p
       ON r.borough = p.borough AND pickup_datetime >= start_time AND pickup_datetime < end_time
GROUP BY ALL
