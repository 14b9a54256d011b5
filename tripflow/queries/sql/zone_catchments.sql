WITH RECURSIVE routes AS (SELECT * FROM ${zone_flows} WHERE pickup_zone_id <> dropoff_zone_id),
links AS (
    SELECT zone_id, first(dropoff_zone_id ORDER BY num_trips DESC, dropoff_zone_id) AS next_zone_id
    FROM (SELECT pickup_zone_id AS zone_id FROM routes UNION SELECT dropoff_zone_id FROM routes)
    LEFT JOIN routes ON pickup_zone_id = zone_id
    GROUP BY zone_id
), walks AS (
    SELECT zone_id, [zone_id] AS visited, coalesce(next_zone_id, zone_id) AS ahead FROM links
    UNION ALL
    SELECT walks.zone_id, list_append(visited, ahead), coalesce(next_zone_id, ahead)
    FROM walks JOIN links ON links.zone_id = ahead
    WHERE NOT list_contains(visited, ahead)
), ends AS (
    SELECT zone_id, next_zone_id, list_min(visited[list_position(visited, ahead):]) AS hub_zone_id,
           (list_position(visited, ahead) - 1)::INTEGER AS hops
    FROM walks JOIN links USING (zone_id)
    WHERE list_contains(visited, ahead)
)
SELECT *, count(*) OVER (PARTITION BY hub_zone_id) AS catchment_size FROM ends
