SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY hour_of_day, day_of_week_num))::INTEGER AS line_no,
       format('Number of trips by hour of day in {}, from {} to {}', borough, start_date, end_date) AS title,
       count(*) OVER (PARTITION BY request_id) AS row_count, hour_of_day, day_of_week_num, num_trips
FROM ${answer_request_table} JOIN request_configs USING (request_id)
QUALIFY line_no <= 10
