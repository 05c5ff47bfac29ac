SELECT airline_id, count(*) AS route_count,
    dense_rank() OVER (ORDER BY count(*) DESC) AS airline_rank
FROM routes
WHERE airline_id IS NOT NULL
GROUP BY airline_id
