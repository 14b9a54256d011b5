SELECT * EXCLUDE (partition_date)
         REPLACE (rate_code_id::BIGINT AS rate_code_id, passenger_count::BIGINT AS passenger_count)
FROM ${typed_trips}
