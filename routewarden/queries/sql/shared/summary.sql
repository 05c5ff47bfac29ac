$flagged,
counts AS (SELECT source_airport_id, count(*) AS total_routes FROM checked_routes GROUP BY ALL),
$judged,
summary AS (
    SELECT 'missing_source_airports' AS anomaly_type, count(*) AS anomaly_count
    FROM flagged WHERE missing_source
    UNION ALL SELECT 'missing_destination_airports', count(*) FROM flagged WHERE missing_destination
    UNION ALL SELECT 'missing_airlines', count(*) FROM flagged WHERE missing_airline
    UNION ALL SELECT 'duplicate_routes', count(*) FROM flagged WHERE is_second_copy
    UNION ALL SELECT 'incomplete_routes', count(*) FROM flagged WHERE is_incomplete
    UNION ALL SELECT 'outlier_airports', count(*) FROM judged WHERE is_outlier
)
