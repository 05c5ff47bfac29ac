SELECT source_airport_id, count(*) AS total_routes FROM routes GROUP BY ALL
