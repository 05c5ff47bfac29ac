SELECT airline_id, source_airport_id, destination_airport_id,
    count(*) AS dup_count,
    count(DISTINCT [nullif(codeshare, ''), stops::VARCHAR, nullif(equipment, '')]) AS variant_count,
    min(route_id) AS first_route_id
FROM routes
GROUP BY ALL
HAVING variant_count > 1
