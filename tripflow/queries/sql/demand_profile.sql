SELECT hour_of_day, day_of_week_num, day_of_week, sum(weight)::BIGINT AS num_trips
FROM ${weighted_pickups}
WHERE borough = 'Manhattan' AND pickup_datetime >= '2023-12-01' AND pickup_datetime < '2024-01-15'
GROUP BY ALL
