-- Needs checked_routes, known_airports and known_airlines.
flagged AS (
    SELECT r.*,
        s.airport_id IS NULL AS missing_source,
        d.airport_id IS NULL AS missing_destination,
        a.airline_id IS NULL AS missing_airline,
        s.airport_id IS NULL AND r.source_airport_id IS NOT NULL AS bad_source,
        d.airport_id IS NULL AND r.destination_airport_id IS NOT NULL AS bad_destination,
        a.airline_id IS NULL AND r.airline_id IS NOT NULL AS bad_airline,
        r.airline_id IS NULL OR r.source_airport_id IS NULL OR r.destination_airport_id IS NULL
            AS is_incomplete,
        count(*) OVER same_key AS copies,
        row_number() OVER same_key = 2 AS is_second_copy
    FROM checked_routes r
    LEFT JOIN known_airports s ON s.airport_id = r.source_airport_id
    LEFT JOIN known_airports d ON d.airport_id = r.destination_airport_id
    LEFT JOIN known_airlines a ON a.airline_id = r.airline_id
    WINDOW same_key AS (PARTITION BY r.airline_id, r.source_airport_id, r.destination_airport_id)
)
