SELECT request_id, hour(pickup_datetime) AS hour_of_day, dayofweek(pickup_datetime) AS day_of_week_num,
       dayname(pickup_datetime) AS day_of_week, sum(weight)::BIGINT AS num_trips,
       bool_or(changed_cells IS NOT NULL) AS refreshed
FROM ${reload_trip_months}
JOIN ${borough_members} ON pickup_zone_id = locationid
JOIN (SELECT * FROM ${valid_requests} LEFT JOIN ${stale_reports} USING (request_id)) USING (borough)
WHERE pickup_datetime >= start_time AND pickup_datetime < end_time
GROUP BY ALL
