WITH $delivered,
$known_from_both,
checked_routes AS (FROM delivered_routes),
$flagged,
totals (table_name, rows_before, row_count) AS (
    SELECT 'airports', count(*), (SELECT count(*) FROM known_airports) FROM airports
    UNION ALL
    SELECT 'airlines', count(*), (SELECT count(*) FROM known_airlines) FROM airlines
    UNION ALL
    SELECT 'routes', count(*), count(*) + (
        SELECT count(*) FROM flagged WHERE NOT (bad_airline OR bad_source OR bad_destination)
    )
    FROM routes
)
SELECT table_name, rows_before, row_count - rows_before AS rows_added, row_count,
    row_count AS distinct_ids
FROM totals
