SELECT * FROM ${typed_trips} SEMI JOIN ${weekly_update} ON date_trunc('week', pickup_datetime) + INTERVAL 1 DAY = period
