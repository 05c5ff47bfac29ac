known_airports AS (
    SELECT airport_id FROM airports
    UNION SELECT airport_id FROM delivered_airports WHERE airport_id IS NOT NULL
),
known_airlines AS (
    SELECT airline_id FROM airlines
    UNION SELECT airline_id FROM delivered_airlines WHERE airline_id IS NOT NULL
)
