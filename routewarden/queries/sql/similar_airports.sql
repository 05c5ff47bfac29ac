WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY airport) AS size
    FROM (
        SELECT DISTINCT source_airport_id AS airport, destination_airport_id AS destination
        FROM routes
        WHERE source_airport_id <> destination_airport_id
    )
    QUALIFY size >= 5
)
SELECT a.airport AS airport_id, b.airport AS other_airport_id, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM served a JOIN served b ON a.destination = b.destination AND a.airport < b.airport
GROUP BY a.airport, b.airport, a.size, b.size
HAVING similarity >= 0.5
