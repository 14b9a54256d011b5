SELECT request_id,
       format('Number of trips by hour of day in {}, from {} to {}', borough, start_date, end_date) AS title
FROM ${valid_requests}
