WITH $delivered
SELECT id::VARCHAR AS airline_id, count(*) AS route_count,
    dense_rank() OVER (ORDER BY count(*) DESC) AS airline_rank
FROM (SELECT airline_id AS id FROM delivered_routes WHERE airline_id IS NOT NULL)
GROUP BY id
ORDER BY route_count DESC, id
LIMIT 10
