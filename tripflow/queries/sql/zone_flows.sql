WITH routes AS (
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS num_trips,
           avg(trip_distance) FILTER (isfinite(trip_distance)) AS mean_distance,
           sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount
    FROM ${typed_trips}
    WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
    GROUP BY ALL
)
SELECT r.pickup_zone_id, r.dropoff_zone_id, r.num_trips,
       r.num_trips / sum(r.num_trips) OVER (PARTITION BY r.pickup_zone_id) AS share_of_origin,
       coalesce(back.num_trips, 0) AS return_trips, r.mean_distance, r.total_amount
FROM routes r
LEFT JOIN routes back ON back.pickup_zone_id = r.dropoff_zone_id AND back.dropoff_zone_id = r.pickup_zone_id
