SELECT partition_date, pickup_zone_id, pickup_datetime, pickup_month, hour_of_day, day_of_week_num, day_of_week,
       period, week(period) AS week_number, year(period) AS year
FROM ${described_trips}
