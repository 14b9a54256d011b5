SELECT borough, time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - quarters * INTERVAL 15 MINUTE AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS num_trips, sum(passenger_count) AS passenger_count
FROM ${described_trips} JOIN ${boroughs} USING (borough), range(4) earlier(quarters)
WHERE pickup_datetime IS NOT NULL
GROUP BY borough, window_start
