SELECT strftime(period - INTERVAL 2 DAY, '%Y-%m-%d') AS week_key, num_trips, period + INTERVAL 5 DAY AS week_end
FROM ${week_period}
