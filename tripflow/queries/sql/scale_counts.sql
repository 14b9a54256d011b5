SELECT *, coalesce((num_trips - min(num_trips) OVER frame)
                   / nullif(max(num_trips) OVER frame - min(num_trips) OVER frame, 0), 0) AS shade
FROM ${count_by_zone}
WINDOW frame AS (PARTITION BY borough)
