SELECT *
FROM routes
WHERE airline_id IS NULL OR source_airport_id IS NULL OR destination_airport_id IS NULL
