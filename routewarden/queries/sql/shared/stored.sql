checked_routes AS (FROM routes),
known_airports AS (SELECT airport_id FROM airports),
known_airlines AS (SELECT airline_id FROM airlines)
