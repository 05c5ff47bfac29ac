SELECT airline_id, count(*) AS route_count,
    rank() OVER (ORDER BY count(*) DESC) AS airline_rank
FROM routes
GROUP BY airline_id
