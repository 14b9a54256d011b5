SELECT * FROM ${typed_trips} ORDER BY ALL LIMIT 10
