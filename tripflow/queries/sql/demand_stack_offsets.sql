SELECT request_id, hour_of_day, day_of_week, num_trips,
       (sum(num_trips) OVER bar - num_trips)::BIGINT AS bar_bottom, (sum(num_trips) OVER bar)::BIGINT AS bar_top
FROM ${answer_request_table}
WINDOW bar AS (PARTITION BY request_id, hour_of_day ORDER BY day_of_week)
