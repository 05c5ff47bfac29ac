WITH counts AS (SELECT source_airport_id, count(*) AS total_routes FROM routes GROUP BY ALL),
centred AS (SELECT *, median(total_routes::DOUBLE) OVER () AS median_routes FROM counts)
SELECT *, median(abs(total_routes - median_routes)) OVER () AS mad_routes
FROM centred
QUALIFY abs(total_routes - median_routes) > 5 * mad_routes
