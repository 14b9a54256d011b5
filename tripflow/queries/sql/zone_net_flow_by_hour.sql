WITH counts AS (
    SELECT zone_id, dayofweek(instant) AS day_of_week_num, hour(instant) AS hour_of_day,
           count(*) FILTER (flow < 0) AS pickups, count(*) FILTER (flow > 0) AS dropoffs,
           sum(flow)::BIGINT AS net_flow
    FROM (
        SELECT pulocationid AS zone_id, tpep_pickup_datetime AS instant, -1 AS flow FROM raw_trips
        UNION ALL SELECT dolocationid, tpep_dropoff_datetime, 1 FROM raw_trips
    )
    WHERE zone_id IS NOT NULL AND instant IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(net_flow) OVER (PARTITION BY zone_id ORDER BY day_of_week_num, hour_of_day))::BIGINT AS running_net
FROM counts
