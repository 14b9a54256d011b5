SELECT hour_of_day, day_of_week_num, day_of_week, count(*) AS num_trips
FROM ${described_trips}
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
