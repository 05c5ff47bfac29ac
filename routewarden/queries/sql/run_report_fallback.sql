WITH $delivered,
$known_from_files,
checked_routes AS (FROM delivered_routes),
$flagged,
counts AS (
    SELECT source_airport_id, count(*) AS total_routes
    FROM delivered_routes
    WHERE source_airport_id IS NOT NULL
    GROUP BY ALL
),
$judged,
totals AS (
    SELECT
        count(*) FILTER (missing_source) AS missing_source_airports,
        count(*) FILTER (missing_destination) AS missing_destination_airports,
        count(*) FILTER (missing_airline) AS missing_airlines,
        count(*) FILTER (is_second_copy AND NOT is_incomplete) AS duplicate_routes,
        count(*) FILTER (is_incomplete) AS incomplete_routes,
        (SELECT count(*) FROM judged WHERE is_outlier) AS outlier_airports
    FROM flagged
)
SELECT *, 'files' AS report_source
FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME anomaly_type VALUE anomaly_count)
