WITH $delivered
SELECT * EXCLUDE (line_id, exported_at)
FROM delivered_airlines
WHERE airline_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY airline_id)
