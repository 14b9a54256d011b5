SELECT request_id, hour_of_day,
       max(num_trips) FILTER (day_of_week = 'Sunday') AS sunday,
       max(num_trips) FILTER (day_of_week = 'Monday') AS monday,
       max(num_trips) FILTER (day_of_week = 'Tuesday') AS tuesday,
       max(num_trips) FILTER (day_of_week = 'Wednesday') AS wednesday,
       max(num_trips) FILTER (day_of_week = 'Thursday') AS thursday,
       max(num_trips) FILTER (day_of_week = 'Friday') AS friday,
       max(num_trips) FILTER (day_of_week = 'Saturday') AS saturday
FROM ${answer_request_table}
GROUP BY ALL
