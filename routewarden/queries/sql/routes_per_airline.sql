SELECT airline_id, count(*) AS route_count FROM routes GROUP BY ALL
