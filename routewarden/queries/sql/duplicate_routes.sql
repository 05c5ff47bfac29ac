SELECT airline_id, source_airport_id, destination_airport_id, count(*) AS dup_count
FROM routes
GROUP BY ALL
HAVING dup_count > 1
