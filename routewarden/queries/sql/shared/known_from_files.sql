known_airports AS (SELECT DISTINCT airport_id FROM delivered_airports WHERE airport_id IS NOT NULL),
known_airlines AS (SELECT DISTINCT airline_id FROM delivered_airlines WHERE airline_id IS NOT NULL)
