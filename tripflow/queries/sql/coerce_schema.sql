SELECT * FROM ${reload_trip_months} SEMI JOIN ${check_deliveries} ON partition_date = file_month AND verdict = 'current'
