SELECT source_airport_id, destination_airport_id, count(*) AS dup_count,
    count(DISTINCT [airline_id]) AS airline_count
FROM routes
GROUP BY ALL
HAVING dup_count > 1
