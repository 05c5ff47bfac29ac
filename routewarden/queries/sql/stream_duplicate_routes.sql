SELECT airline_id, source_airport_id, destination_airport_id, count(*) AS dup_count,
    min(route_id) AS first_route_id, max(route_id) AS last_route_id
FROM routes
GROUP BY ALL
HAVING dup_count > 1
