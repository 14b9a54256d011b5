SELECT * FROM ${typed_trips} WHERE pickup_datetime >= '2023-01-01' AND pickup_datetime < '2024-04-01'
