SELECT * FROM ${semi_join_borough} WHERE pickup_datetime >= '2023-12-01' AND pickup_datetime < '2024-01-15'
