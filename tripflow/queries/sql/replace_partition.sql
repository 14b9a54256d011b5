SELECT partition_date, count(*) AS row_count FROM ${reload_trip_months} GROUP BY ALL
