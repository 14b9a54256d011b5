SELECT borough, hour_of_day, day_of_week_num, count(*) AS num_trips,
       sum(trip_distance) / (sum(duration_s) / 3600) AS speed_mph, avg(duration_s) / 60 AS mean_minutes
FROM ${described_trips}
WHERE duration_s BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY ALL
