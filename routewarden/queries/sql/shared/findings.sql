$summary,
findings AS (
    SELECT anomaly_type, airline_id, source_airport_id, destination_airport_id, count(*) AS routes
    FROM flagged, unnest([
        if(missing_source, 'missing_source_airports', NULL),
        if(missing_destination, 'missing_destination_airports', NULL),
        if(missing_airline, 'missing_airlines', NULL),
        if(copies > 1, 'duplicate_routes', NULL),
        if(is_incomplete, 'incomplete_routes', NULL)
    ]) AS found (anomaly_type)
    WHERE anomaly_type IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'outlier_airports', NULL, source_airport_id, NULL, total_routes FROM judged WHERE is_outlier
)
