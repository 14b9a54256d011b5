SELECT zone, geometry, num_trips,
       coalesce((num_trips - min(num_trips) OVER ()) / nullif(max(num_trips) OVER () - min(num_trips) OVER (), 0), 0)
           AS shade
FROM ${zone_counts}
