PIVOT (SELECT hour_of_day, lower(day_of_week) AS day, num_trips FROM ${count_by_hour_weekday})
ON day IN ('sunday', 'monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday')
USING max(num_trips)
