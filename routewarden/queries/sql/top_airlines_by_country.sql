SELECT country, airline_id, count(*) AS route_count,
    rank() OVER (PARTITION BY country ORDER BY count(*) DESC) AS airline_rank
FROM routes JOIN airports ON airport_id = source_airport_id
GROUP BY country, airline_id
QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, airline_id NULLS LAST) <= 10
