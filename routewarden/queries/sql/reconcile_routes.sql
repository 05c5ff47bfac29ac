WITH $delivered
SELECT airline_id, source_airport_id, destination_airport_id,
    count(route_id) AS stored_count,
    count(line_id) AS file_count,
    CASE
        WHEN file_count = 0 THEN 'only_stored'
        WHEN stored_count = 0 THEN 'only_in_files'
        ELSE 'count_differs'
    END AS difference
FROM (FROM routes UNION ALL BY NAME FROM delivered_routes)
GROUP BY airline_id, source_airport_id, destination_airport_id
HAVING stored_count <> file_count
