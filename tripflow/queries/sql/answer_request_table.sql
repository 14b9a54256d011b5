SELECT request_id, hour_of_day, day_of_week_num, day_of_week, sum(weight)::BIGINT AS num_trips
FROM ${valid_requests} JOIN ${weighted_pickups} USING (borough)
WHERE pickup_datetime >= start_time AND pickup_datetime < end_time
GROUP BY ALL
