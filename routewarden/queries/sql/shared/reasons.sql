$flagged,
reasons AS (
    SELECT line_id, airline_id, source_airport_id, destination_airport_id, CASE
        WHEN bad_airline THEN 'unknown_airline'
        WHEN bad_source THEN 'unknown_source_airport'
        WHEN bad_destination THEN 'unknown_destination_airport'
    END AS reason
    FROM flagged
)
