SELECT anomaly_type, earlier.anomaly_count AS count_before, later.anomaly_count AS count_after
FROM (
    WITH $stored,
    $summary
    FROM summary
) AS earlier
JOIN (
    WITH $delivered,
    $known_from_both,
    checked_routes AS (FROM routes UNION ALL BY NAME FROM delivered_routes),
    $summary
    FROM summary
) AS later USING (anomaly_type)
