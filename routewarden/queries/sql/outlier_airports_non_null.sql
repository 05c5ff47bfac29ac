WITH counts AS (
    SELECT source_airport_id, count(*) AS total_routes
    FROM routes
    WHERE source_airport_id IS NOT NULL
    GROUP BY ALL
),
$judged
SELECT * EXCLUDE (is_outlier) FROM judged WHERE is_outlier
