WITH counts AS (
    SELECT source_airport_id, count(*) AS total_routes
    FROM routes
    GROUP BY ALL
),
$judged
SELECT 'outlier_airports' AS check_name, count(*) AS row_count, NULL::VARCHAR AS error_text
FROM judged WHERE is_outlier
UNION ALL
SELECT 'airline_rank', count(*), NULL FROM (SELECT DISTINCT airline_id FROM routes)
