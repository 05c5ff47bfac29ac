WITH counts AS (
    SELECT airline_id, count(*) AS total_routes
    FROM routes
    GROUP BY ALL
),
$judged
SELECT * EXCLUDE (is_outlier) FROM judged WHERE is_outlier
