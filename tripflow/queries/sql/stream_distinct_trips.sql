SELECT DISTINCT * EXCLUDE (partition_date) FROM ${typed_trips}
