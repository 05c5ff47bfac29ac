WITH counts AS (
    SELECT source_airport_id, country, count(*) AS total_routes
    FROM routes JOIN airports ON airport_id = source_airport_id
    GROUP BY ALL
),
measured AS (
    SELECT *,
        avg(total_routes) OVER peers AS avg_routes,
        stddev_pop(total_routes) OVER peers AS std_routes,
        (count(*) OVER peers)::HUGEINT AS n,
        sum(total_routes) OVER peers AS s,
        sum(total_routes::HUGEINT * total_routes) OVER peers AS q
    FROM counts
    WINDOW peers AS (PARTITION BY country)
)
SELECT * EXCLUDE (n, s, q)
FROM measured
WHERE (n * total_routes - s) * (n * total_routes - s) > 4 * (n * q - s * s)
