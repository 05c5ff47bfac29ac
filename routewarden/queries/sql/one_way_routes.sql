WITH keys AS (
    SELECT airline_id, source_airport_id, destination_airport_id, count(*) AS route_count
    FROM routes
    WHERE source_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM keys back
    WHERE back.source_airport_id = there.destination_airport_id
        AND back.destination_airport_id = there.source_airport_id
) AS other_return
FROM keys there
WHERE airline_id IS NOT NULL AND NOT EXISTS (
    FROM keys back
    WHERE back.airline_id = there.airline_id
        AND back.source_airport_id = there.destination_airport_id
        AND back.destination_airport_id = there.source_airport_id
)
