WITH $delivered,
first_seen AS (
    SELECT airport_id, min(exported_at) AS known_from FROM delivered_airports GROUP BY ALL
)
SELECT line_id, source_airport_id, if(known_from IS NULL, 'never', 'late') AS status,
    (epoch_us(known_from) - epoch_us(exported_at)) // 1000000 AS wait_seconds
FROM delivered_routes
JOIN route_lines USING (line_id)
LEFT JOIN first_seen ON airport_id = source_airport_id
WHERE exported_at IS NOT NULL AND source_airport_id IS NOT NULL
    AND (known_from IS NULL OR known_from > exported_at)
