legs AS (
    SELECT source_airport_id AS origin, destination_airport_id AS target, count(*) AS routes
    FROM routes
    WHERE source_airport_id IN (SELECT airport_id FROM airports)
        AND destination_airport_id IN (SELECT airport_id FROM airports)
    GROUP BY ALL
)
