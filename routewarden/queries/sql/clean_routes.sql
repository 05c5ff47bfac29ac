SELECT *
FROM routes
WHERE airline_id IN (SELECT airline_id FROM airlines)
    AND source_airport_id IN (SELECT airport_id FROM airports)
    AND destination_airport_id IN (SELECT airport_id FROM airports)
QUALIFY route_id = min(route_id) OVER (
    PARTITION BY airline_id, source_airport_id, destination_airport_id
)
