SELECT zone, borough, geometry, sum(num_pickups)::BIGINT AS num_trips
FROM ${project_zones}
WHERE num_pickups > 0
GROUP BY ALL
