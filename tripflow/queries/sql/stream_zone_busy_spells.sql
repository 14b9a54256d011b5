WITH pickups AS (
    SELECT pulocationid AS zone_id, tpep_pickup_datetime AS instant,
           instant >= lag(instant) OVER (PARTITION BY zone_id ORDER BY instant) + INTERVAL 30 MINUTE AS after_break
    FROM raw_trips
    WHERE zone_id IS NOT NULL AND instant IS NOT NULL
)
SELECT zone_id, min(instant) AS first_pickup, max(instant) AS last_pickup, count(*) AS num_trips
FROM (SELECT *, sum(if(after_break, 1, 0)) OVER (PARTITION BY zone_id ORDER BY instant) AS spell FROM pickups)
GROUP BY zone_id, spell
HAVING num_trips > 1
