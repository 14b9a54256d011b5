WITH billed AS (SELECT * FROM ${typed_trips} WHERE isfinite(total_amount) AND total_amount > 0),
routes AS (
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS route_trips,
           list_sort(list(total_amount))[(count(*) + 1) // 2] AS route_median
    FROM billed GROUP BY ALL
)
SELECT pickup_zone_id, dropoff_zone_id, pickup_datetime, total_amount, route_trips, route_median,
       if(total_amount > route_median, 'high', 'low') AS direction
FROM billed JOIN routes USING (pickup_zone_id, dropoff_zone_id)
WHERE route_trips >= 5 AND total_amount NOT BETWEEN route_median / 4 AND route_median * 4
