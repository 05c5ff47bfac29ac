WITH $delivered
SELECT * EXCLUDE (line_id, exported_at)
FROM delivered_airports
WHERE airport_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY airport_id)
