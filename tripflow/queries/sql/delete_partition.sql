SELECT * FROM ${typed_trips} WHERE partition_date < (SELECT max(file_month) FROM raw_trips)
