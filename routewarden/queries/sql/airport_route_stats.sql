WITH counts AS (
    SELECT source_airport_id, count(*) AS total_routes
    FROM routes
    GROUP BY ALL
),
$judged
SELECT * EXCLUDE (is_outlier) FROM judged
