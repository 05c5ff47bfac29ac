$delivered,
checked_routes AS (FROM delivered_routes),
known_airports AS (SELECT airport_id FROM airports),
known_airlines AS (SELECT airline_id FROM airlines),
$flagged
