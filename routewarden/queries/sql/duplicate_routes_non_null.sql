SELECT airline_id, source_airport_id, destination_airport_id, count(*) AS dup_count
FROM routes
WHERE airline_id IS NOT NULL
    AND source_airport_id IS NOT NULL
    AND destination_airport_id IS NOT NULL
GROUP BY ALL
HAVING dup_count > 1
