SELECT *, (sum(num_trips) OVER bar - num_trips)::BIGINT AS bar_bottom, (sum(num_trips) OVER bar)::BIGINT AS bar_top
FROM ${count_by_hour_weekday}
WINDOW bar AS (PARTITION BY hour_of_day ORDER BY day_of_week)
