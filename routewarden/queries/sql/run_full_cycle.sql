WITH $first_load,
checked_routes AS (
    FROM delivered_routes
    WHERE line_id IN (SELECT line_id FROM verdicts WHERE table_name = 'routes' AND reason IS NULL)
),
$summary
SELECT *, '2024-01-02 03:04:05' AS run_timestamp, '20240102T030405Z' AS run_id FROM summary
