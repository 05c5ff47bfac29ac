SELECT anomaly_type, airline_id, source_airport_id, destination_airport_id,
    CASE WHEN min(run) = 2 THEN 'new' WHEN max(run) = 1 THEN 'resolved' ELSE 'open' END AS status,
    max(if(run = 1, routes, 0)) AS routes_before,
    max(if(run = 2, routes, 0)) AS routes_after
FROM (
    (
        WITH $stored,
        $findings
        SELECT *, 1 AS run FROM findings
    )
    UNION ALL (
        WITH $delivered,
        $known_from_both,
        checked_routes AS (FROM routes UNION ALL BY NAME FROM delivered_routes),
        $findings
        SELECT *, 2 FROM findings
    )
)
GROUP BY anomaly_type, airline_id, source_airport_id, destination_airport_id
