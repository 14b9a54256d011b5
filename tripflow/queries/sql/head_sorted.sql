SELECT * FROM ${count_by_hour_weekday} ORDER BY hour_of_day, day_of_week_num LIMIT 10
