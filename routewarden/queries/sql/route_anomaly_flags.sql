WITH $stored,
$summary
SELECT route_id, missing_source, missing_destination, missing_airline, is_incomplete,
    copies > 1 AS is_duplicate, is_outlier AS outlier_source
FROM flagged JOIN judged ON judged.source_airport_id IS NOT DISTINCT FROM flagged.source_airport_id
