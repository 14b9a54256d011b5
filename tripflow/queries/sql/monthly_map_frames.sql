WITH counts AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, objectid, borough, zone, count(*) AS num_trips
    FROM raw_trips JOIN raw_zones ON pulocationid = locationid JOIN ${boroughs} USING (borough)
    WHERE the_geom IS NOT NULL AND tpep_pickup_datetime >= '2023-01-01' AND tpep_pickup_datetime < '2024-04-01'
    GROUP BY ALL
)
SELECT *, coalesce((num_trips - min(num_trips) OVER frame)
                   / nullif(max(num_trips) OVER frame - min(num_trips) OVER frame, 0), 0) AS shade
FROM counts
WINDOW frame AS (PARTITION BY borough, pickup_month)
